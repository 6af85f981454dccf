-- Finite feature values with their feature's quartiles and box plot fences.
SELECT *, q25 - 1.5 * (q75 - q25) AS fence_low, q75 + 1.5 * (q75 - q25) AS fence_high
FROM {{_feature_values}} JOIN {{describe_features}} USING (feature)
WHERE x IS NOT NULL
