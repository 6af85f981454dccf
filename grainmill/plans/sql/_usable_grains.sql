-- Grains with seven finite features.
SELECT * FROM {{_grain_vectors}} WHERE list_count(vector) = 7
