WITH totals AS (
    SELECT job, instance, sum(scored) AS predictions, count(*) FILTER (failed) AS errors, count(latency) AS measured,
           coalesce(sum(latency), 0) AS seconds,
           last(last_probability ORDER BY finished_at, call_id) FILTER (NOT failed AND isfinite(last_probability)) AS p
    FROM {{_calls}}
    GROUP BY ALL
)
SELECT job, instance,
       unnest(['prediction_total', 'prediction_errors_total', 'inference_up', 'prediction_latency_seconds_count',
               'prediction_latency_seconds_sum', 'model_probability_toskal', 'model_probability_arvena',
               'last_predicted_class_arvena']) AS metric,
       '' AS le,
       unnest([predictions, errors, 1, measured, seconds, coalesce(p, 0), coalesce(1 - p, 0),
               coalesce(p <= 0.5, false)::INT])::DOUBLE AS sample_value
FROM totals
UNION ALL
SELECT job, instance, 'prediction_latency_seconds_bucket', spelling, count(*) FILTER (latency <= le)
FROM {{_calls}}, {{_latency_bounds}}
GROUP BY job, instance, spelling
