SELECT feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) + 0 AS min_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) + 0 AS max_value
FROM {{_features}} LEFT JOIN {{_feature_values}} USING (feature)
GROUP BY feature
