WITH scrapes AS (
    SELECT *, floor((epoch_us(ts) - lag(epoch_us(ts)) OVER target) / 5e6 + 0.5) - 1 AS skipped,
           count(*) FILTER (sample_value <> 0) OVER target AS successes
    FROM {{_readings}}
    WHERE metric = 'up'
    WINDOW target AS (PARTITION BY job, instance ORDER BY ts)
), outages AS (
    SELECT *, count(*) FILTER (sample_value = 0) OVER (PARTITION BY job, instance, successes) AS outage FROM scrapes
)
SELECT job, instance, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS scrapes,
       count(*) FILTER (sample_value = 0) AS failed, coalesce(sum(skipped) FILTER (skipped > 0), 0)::BIGINT AS missed,
       (count(*) - failed) / (count(*) + missed) AS availability, max(outage) AS longest_failed_run
FROM outages
GROUP BY job, instance
