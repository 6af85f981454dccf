WITH states AS {{evaluate_alert_rules}}, episodes AS (
    SELECT alert, job, instance, active_since, severity, min(tick) FILTER (state = 'firing') AS fired_at,
           max(tick) + INTERVAL 30 SECOND AS resolved_at, count(*) FILTER (state = 'firing') AS firing_ticks,
           max(observed) AS peak
    FROM states
    GROUP BY alert, job, instance, active_since, severity
    HAVING firing_ticks > 0
)
SELECT episodes.* EXCLUDE (peak), CASE WHEN state = 'inactive' THEN 'recovered' ELSE 'no_data' END AS ended_by, peak
FROM episodes
LEFT JOIN (SELECT alert, job, instance, tick AS resolved_at, state FROM states) USING (alert, job, instance, resolved_at)
