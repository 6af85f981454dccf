-- Each call once, with the first 30-second tick at or after it as its pane.
SELECT DISTINCT *, http_status <> 200 AS failed,
       CASE WHEN http_status = 200 THEN coalesce(n_rows, 0) ELSE 0 END AS scored,
       CASE WHEN isfinite(latency_s) AND latency_s >= 0 THEN latency_s END AS latency,
       time_bucket(INTERVAL 30 SECOND, finished_at - INTERVAL 1 MICROSECOND) + INTERVAL 30 SECOND AS pane
FROM serving_log
