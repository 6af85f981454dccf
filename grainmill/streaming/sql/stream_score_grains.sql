SELECT grain_id, bundle_id, probability, predicted FROM {{_grain_scores}} WHERE is_newest AND s IS NOT NULL
