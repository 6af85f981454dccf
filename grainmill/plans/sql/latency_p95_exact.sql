WITH measured AS (
    SELECT * FROM {{_call_windows}} WHERE latency IS NOT NULL
), buckets AS (
    SELECT job, tick, le, count(*) AS n, count(*) FILTER (latency <= le) AS reached
    FROM measured, {{_latency_bounds}}
    WHERE isfinite(le)
    GROUP BY ALL
), steps AS (
    SELECT *, lag(le, 1, 0) OVER rising AS lower, lag(reached, 1, 0) OVER rising AS below
    FROM buckets
    WINDOW rising AS (PARTITION BY job, tick ORDER BY le)
), estimates AS (
    SELECT job, tick, arg_min(lower + (le - lower) * (0.95 * n - below) / (reached - below), le) AS estimate
    FROM steps
    WHERE reached >= 0.95 * n
    GROUP BY ALL
)
SELECT job, tick, count(*) AS n, quantile_cont(latency, 0.95) AS p95_exact, coalesce(estimate, 10) AS p95_buckets
FROM measured LEFT JOIN estimates USING (job, tick)
GROUP BY job, tick, estimate
