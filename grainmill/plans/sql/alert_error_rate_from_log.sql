WITH breaches AS (
    SELECT *, epoch(tick) / 30 - row_number() OVER (PARTITION BY job, instance ORDER BY tick) AS run
    FROM {{request_rates}}
    WHERE errors > 30
)
SELECT job, instance, tick, errors, error_rate, error_ratio,
       min(tick) OVER (PARTITION BY job, instance, run) AS active_since,
       CASE WHEN tick >= active_since + INTERVAL 2 MINUTE THEN 'firing' ELSE 'pending' END AS state
FROM breaches
