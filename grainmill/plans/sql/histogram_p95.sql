WITH raised AS (
    SELECT job, tick, le, max(rate) OVER (PARTITION BY job, tick ORDER BY le) AS rate FROM {{bucket_rates}}
), histograms AS (
    SELECT job, tick, max(rate) FILTER (isinf(le)) AS total_rate, max(le) FILTER (isfinite(le)) AS last_bound
    FROM raised
    GROUP BY ALL
), steps AS (
    SELECT *, lag(le, 1, 0) OVER rising AS lower, lag(rate, 1, 0) OVER rising AS below, 0.95 * total_rate AS target
    FROM raised JOIN histograms USING (job, tick)
    WINDOW rising AS (PARTITION BY job, tick ORDER BY le)
), estimates AS (
    SELECT job, tick,
           CASE WHEN isinf(le) THEN last_bound ELSE lower + (le - lower) * (target - below) / (rate - below) END AS p95
    FROM steps
    WHERE total_rate > 0 AND rate >= target * (1 - 1e-9)
    QUALIFY row_number() OVER (PARTITION BY job, tick ORDER BY le) = 1
)
SELECT job, tick, total_rate, p95 FROM histograms LEFT JOIN estimates USING (job, tick)
