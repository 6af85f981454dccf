WITH readings AS (
    SELECT instance, metric, ts, max(sample_value) AS sample_value,
           coalesce(array_to_string([e.key || '=' || e.value FOR e IN list_sort(map_entries(label_set))
                                     IF e.value <> ''], ','), '') AS labels_text
    FROM metric_samples
    WHERE job = 'sorter-main' AND coalesce(label_set['le'], '') IN ('+Inf', '') AND isfinite(sample_value)
    GROUP BY ALL
)
SELECT instance, metric, labels_text, count(*) AS n_samples, max(ts) AS last_ts,
       arg_max(sample_value, ts) AS last_value
FROM readings
GROUP BY ALL
