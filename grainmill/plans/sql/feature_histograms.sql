WITH ranges AS (
    SELECT feature, min(x) - 0.5 * (min(x) = max(x))::INT AS lo, max(x) + 0.5 * (min(x) = max(x))::INT AS hi
    FROM {{_feature_values}}
    WHERE x IS NOT NULL
    GROUP BY feature
), counts AS (
    SELECT feature, least(floor((x - lo) * 30 / (hi - lo)), 29)::INT AS bin, count(*) AS n
    FROM {{_feature_values}} JOIN ranges USING (feature)
    WHERE x IS NOT NULL
    GROUP BY ALL
)
SELECT feature, bin, lo + bin * (hi - lo) / 30 AS bin_start, lo + (bin + 1) * (hi - lo) / 30 AS bin_end,
       coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(30))::INT AS bin FROM ranges) LEFT JOIN counts USING (feature, bin)
