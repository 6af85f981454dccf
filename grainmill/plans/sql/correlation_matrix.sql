WITH pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.x, b.x AS y
    FROM {{_feature_values}} a JOIN {{_feature_values}} b USING (grain_id)
    WHERE a.x IS NOT NULL AND b.x IS NOT NULL
), cells AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b FROM {{_features}} a, {{_features}} b
)
SELECT feature_a, feature_b, count(x) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS corr
FROM cells LEFT JOIN pairs USING (feature_a, feature_b)
GROUP BY feature_a, feature_b
