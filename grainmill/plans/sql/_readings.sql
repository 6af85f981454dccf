-- The greatest finite value per series and time. le is a bucket's bound, and 0 for other metrics.
SELECT job, instance, metric, ts, max(sample_value) AS sample_value,
       CASE WHEN metric <> 'prediction_latency_seconds_bucket' THEN 0
            WHEN label_set['le'] = '+Inf' THEN 'Infinity'::DOUBLE
            WHEN regexp_full_match(label_set['le'], '\+?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(label_set['le'] AS DOUBLE)) THEN try_cast(label_set['le'] AS DOUBLE)
       END AS le,
       time_bucket(INTERVAL 30 SECOND, ts - INTERVAL 1 MICROSECOND) + INTERVAL 30 SECOND AS pane
FROM metric_samples
WHERE isfinite(sample_value)
GROUP BY ALL
