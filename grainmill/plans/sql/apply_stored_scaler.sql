SELECT grain_id, bundle_id, standardized AS features, s IS NOT NULL AS is_complete
FROM {{_grain_scores}}
WHERE is_newest
