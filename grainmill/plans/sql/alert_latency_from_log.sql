WITH breaches AS (
    SELECT job, tick, count(latency) AS n, count(*) FILTER (latency > 1) AS slow_calls,
           epoch(tick) / 30 - row_number() OVER (PARTITION BY job ORDER BY tick) AS run
    FROM {{_call_windows}}
    GROUP BY job, tick
    HAVING 20 * slow_calls > n
)
SELECT job, tick, n, slow_calls, min(tick) OVER (PARTITION BY job, run) AS active_since,
       CASE WHEN tick >= active_since + INTERVAL 2 MINUTE THEN 'firing' ELSE 'pending' END AS state
FROM breaches
