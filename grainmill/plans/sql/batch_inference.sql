WITH served AS (
    SELECT max(bundle_id) AS served_id
    FROM {{resolve_production_models}} SEMI JOIN model_bundles USING (bundle_id)
    WHERE model_name = 'grain-sorter'
)
SELECT grain_id, bundle_id, CASE WHEN served_id IS NULL THEN 'fallback' ELSE 'registry' END AS model_source,
       probability, predicted
FROM {{_grain_scores}}, served
WHERE coalesce(bundle_id = served_id, is_newest)
