WITH closest AS (
    SELECT feature_a AS feature, feature_b AS closest_feature, corr AS closest_corr
    FROM {{correlation_matrix}} JOIN {{_features}} other ON other.feature = feature_b
    WHERE feature_a <> feature_b AND corr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feature_a ORDER BY round(abs(corr), 9) DESC, other.position) = 1
)
SELECT feature, d.n, (SELECT count(*) FROM grains) - d.n AS missing, mean, std, q50 AS median,
       coalesce(outliers_low + outliers_high, 0) AS outliers, closest_feature, closest_corr
FROM {{describe_features}} d LEFT JOIN {{boxplot_stats}} USING (feature) LEFT JOIN closest USING (feature)
