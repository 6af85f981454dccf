-- Every grain scored with every stored bundle.
WITH scores AS (
    SELECT grain_id, variety, vector, bundle_id, classes,
           bundle_id = (SELECT max(bundle_id) FROM model_bundles) AS is_newest,
           [(vector[i] - means[i]) / scales[i] FOR i IN range(1, 8)] AS standardized,
           CASE WHEN list_count(vector) = 7 THEN
               intercept + list_sum([weights[i] * (vector[i] - means[i]) / scales[i] FOR i IN range(1, 8)])
           END AS s
    FROM {{_grain_vectors}}, model_bundles
)
SELECT *, 1 / (1 + exp(-s)) AS probability, classes[1 + (s > 0)::INT] AS predicted FROM scores
