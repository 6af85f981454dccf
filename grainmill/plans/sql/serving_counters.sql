WITH scraped AS (
    SELECT job, instance, time_bucket(INTERVAL 5 SECOND, finished_at - INTERVAL 1 MICROSECOND) + INTERVAL 5 SECOND AS ts,
           sum(scored) AS predictions, count(*) FILTER (failed) AS errors, count(*) AS calls
    FROM {{_calls}}
    GROUP BY ALL
), instants AS (
    SELECT job, instance, unnest(generate_series(min(ts), max(ts), INTERVAL 5 SECOND)) AS ts
    FROM scraped
    GROUP BY job, instance
)
SELECT job, instance, ts, (sum(predictions) OVER so_far)::BIGINT AS predictions_total,
       (sum(errors) OVER so_far)::BIGINT AS errors_total, (sum(calls) OVER so_far)::BIGINT AS calls_total
FROM instants LEFT JOIN scraped USING (job, instance, ts)
WINDOW so_far AS (PARTITION BY job, instance ORDER BY ts)
