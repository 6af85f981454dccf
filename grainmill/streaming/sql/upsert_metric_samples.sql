WITH store AS (
    SELECT job, instance, metric, coalesce(label_set['le'], '') AS le, ts, max(sample_value) AS sample_value
    FROM metric_samples
    WHERE isfinite(sample_value)
    GROUP BY ALL
)
SELECT job, instance, metric, le, ts::DATE AS day, count(*) AS n_samples, sum(sample_value) AS value_sum,
       min(ts) AS first_ts, max(ts) AS last_ts, arg_max(sample_value, ts) AS last_value
FROM store
GROUP BY ALL
