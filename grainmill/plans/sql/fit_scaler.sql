WITH clean AS (
    SELECT * FROM {{_feature_values}} SEMI JOIN {{_clean_grains}} USING (grain_id)
), moments AS (
    SELECT feature, position, count(x) AS n, avg(x) AS mean,
           CASE WHEN min(x) = max(x) THEN 0 ELSE var_pop(x) END AS variance
    FROM {{_features}} LEFT JOIN clean USING (feature, position)
    GROUP BY ALL
)
SELECT *, CASE WHEN variance = 0 THEN 1 ELSE sqrt(variance) END AS scale FROM moments
