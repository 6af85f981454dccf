-- One row per grain and feature; x is null unless it is finite.
SELECT grain_id, variety, feature, position, vector[position + 1] AS x
FROM {{_grain_vectors}}, {{_features}}
