SELECT job, time_bucket(INTERVAL 5 MINUTE, finished_at - INTERVAL 1 MICROSECOND) + INTERVAL 5 MINUTE AS period_end, le,
       count(*) FILTER (latency <= le) AS bucket_count, count(*) AS latency_count, sum(latency) AS latency_sum
FROM {{_calls}}, {{_latency_bounds}}
WHERE latency IS NOT NULL
GROUP BY ALL
