SELECT tick, severity, count(*) FILTER (state = 'inactive') AS inactive, count(*) FILTER (state = 'pending') AS pending,
       count(*) FILTER (state = 'firing') AS firing, count(DISTINCT job) FILTER (state = 'firing') AS firing_jobs,
       min(active_since) FILTER (state = 'firing') AS oldest_active_since
FROM {{evaluate_alert_rules}}
GROUP BY ALL
