SELECT job, instance, tick, count(*) AS calls, count(*) FILTER (failed) AS errors, errors / 300 AS error_rate,
       errors / calls AS error_ratio
FROM {{_call_windows}}
WHERE logged_at <= finished_at + INTERVAL 10 MINUTE
GROUP BY job, instance, tick
