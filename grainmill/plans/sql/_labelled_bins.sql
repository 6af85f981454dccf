-- The finite feature values of labelled grains, on 30 bins that all varieties share.
WITH labelled AS (
    SELECT * FROM {{_feature_values}} WHERE x IS NOT NULL AND variety IS NOT NULL
), ranges AS (
    SELECT feature, min(x) - 0.5 * (min(x) = max(x))::INT AS lo, max(x) + 0.5 * (min(x) = max(x))::INT AS hi
    FROM labelled
    GROUP BY feature
)
SELECT *, least(floor((x - lo) * 30 / (hi - lo)), 29)::INT AS bin FROM labelled JOIN ranges USING (feature)
