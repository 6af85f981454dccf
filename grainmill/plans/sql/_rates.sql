-- The rate of every counter and bucket at every tick. Times are in microseconds.
WITH stepped AS (
    SELECT *, lag(sample_value) OVER (PARTITION BY job, instance, metric, le, tick ORDER BY ts) AS previous
    FROM {{_reading_windows}}
    WHERE metric IN ('prediction_total', 'prediction_errors_total') OR le > 0
), windows AS (
    SELECT job, instance, metric, le, tick, count(*) AS n_samples, arg_min(sample_value, ts) AS first_reading,
           sum(CASE WHEN sample_value < previous THEN sample_value ELSE sample_value - previous END) AS increase,
           epoch_us(max(ts)) - epoch_us(min(ts)) AS span,
           epoch_us(min(ts)) - epoch_us(tick - INTERVAL 5 MINUTE) AS start_gap,
           epoch_us(tick) - epoch_us(max(ts)) AS end_gap
    FROM stepped
    GROUP BY job, instance, metric, le, tick
    HAVING count(*) >= 2
), stretched AS (
    SELECT *, span / (n_samples - 1) AS step,
           CASE WHEN 10 * start_gap * (n_samples - 1) >= 11 * span THEN step / 2 ELSE start_gap END AS lead_in,
           CASE WHEN 10 * end_gap * (n_samples - 1) >= 11 * span THEN step / 2 ELSE end_gap END AS lead_out,
           CASE WHEN increase > 0 AND first_reading >= 0 THEN span * first_reading / increase END AS since_zero
    FROM windows
)
SELECT *, increase * (span + least(lead_in, since_zero) + lead_out) / span / 300 AS rate FROM stretched
