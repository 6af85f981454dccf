WITH entries AS (
    SELECT DISTINCT job, instance, valid_from, coalesce(valid_to, TIMESTAMP 'infinity') AS valid_to
    FROM scrape_targets
    WHERE valid_to IS NULL OR valid_to > valid_from
), periods AS (
    SELECT a.job, a.instance, a.valid_from AS configured_from, min(b.valid_to) AS configured_to
    FROM entries a JOIN entries b ON a.job = b.job AND a.instance = b.instance AND b.valid_to > a.valid_from
    WHERE NOT EXISTS (FROM entries e WHERE e.job = a.job AND e.instance = a.instance
                      AND e.valid_from < a.valid_from AND e.valid_to >= a.valid_from)
      AND NOT EXISTS (FROM entries e WHERE e.job = b.job AND e.instance = b.instance
                      AND e.valid_from <= b.valid_to AND e.valid_to > b.valid_to)
    GROUP BY ALL
), unscraped AS (
    SELECT *, list_filter(
        generate_series(time_bucket(INTERVAL 30 SECOND, configured_from),
                        coalesce((SELECT max(ts) FROM metric_samples), configured_from - INTERVAL 1 DAY), INTERVAL 30 SECOND),
        lambda tick: tick >= configured_from AND tick < configured_to) AS ticks
    FROM periods p
    WHERE NOT EXISTS (FROM metric_samples s WHERE s.job = p.job AND s.instance = p.instance AND metric = 'up'
                      AND isfinite(sample_value) AND ts >= configured_from AND ts < configured_to)
)
SELECT job, instance, configured_from, nullif(configured_to, TIMESTAMP 'infinity') AS configured_to,
       len(ticks) AS n_ticks, ticks[1] AS active_since, ticks[-1] AS last_tick, ticks[3] AS fired_at,
       CASE WHEN len(ticks) >= 3 THEN 'firing' WHEN len(ticks) > 0 THEN 'pending' ELSE 'inactive' END AS state
FROM unscraped
