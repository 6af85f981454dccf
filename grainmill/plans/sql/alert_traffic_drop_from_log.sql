WITH watched AS (
    SELECT job, instance, unnest(generate_series(min(pane), max(finished_at), INTERVAL 30 SECOND)) AS tick
    FROM {{_calls}}
    GROUP BY job, instance
), breaches AS (
    SELECT job, instance, tick, count(call_id) AS calls,
           epoch(tick) / 30 - row_number() OVER (PARTITION BY job, instance ORDER BY tick) AS run
    FROM watched LEFT JOIN {{_call_windows}} USING (job, instance, tick)
    GROUP BY job, instance, tick
    HAVING count(*) FILTER (scored > 0) = 0
)
SELECT job, instance, tick, calls, min(tick) OVER (PARTITION BY job, instance, run) AS active_since,
       CASE WHEN tick >= active_since + INTERVAL 5 MINUTE THEN 'firing' ELSE 'pending' END AS state
FROM breaches
