WITH ticks AS (
    SELECT job, instance, unnest(generate_series(min(tick), max(tick), INTERVAL 30 SECOND)) AS tick
    FROM {{_call_windows}}
    GROUP BY job, instance
)
SELECT job, instance, tick, count(call_id) AS calls, count(*) FILTER (failed) AS errors,
       coalesce(sum(scored), 0)::BIGINT AS predictions, predictions / 300 AS prediction_rate,
       errors / 300 AS error_rate, errors / nullif(calls, 0) AS error_ratio
FROM ticks LEFT JOIN {{_call_windows}} USING (job, instance, tick)
GROUP BY job, instance, tick
