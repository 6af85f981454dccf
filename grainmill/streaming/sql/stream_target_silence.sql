WITH used AS (
    SELECT * FROM metric_samples WHERE metric = 'up' AND ingested_at <= ts + INTERVAL 10 MINUTE
), signs AS (
    SELECT DISTINCT job, instance, ts
    FROM used
    QUALIFY sample_value = 1 OR ts = min(ts) OVER (PARTITION BY job, instance)
)
SELECT job, instance, ts AS last_seen, ts + INTERVAL 60 SECOND AS down_at,
       lead(ts) OVER (PARTITION BY job, instance ORDER BY ts) AS back_at
FROM signs
QUALIFY coalesce(back_at, (SELECT max(ts) FROM used)) > down_at
