SELECT job, instance, active_since, max(tick) AS last_tick, count(*) AS n_ticks,
       min(tick) FILTER (state = 'firing') AS fired_at
FROM {{evaluate_alert_rules}}
WHERE alert = 'ExporterDown' AND state <> 'inactive'
GROUP BY ALL
