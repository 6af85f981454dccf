-- Complete grains, one per group of copies.
SELECT min(grain_id) AS grain_id, area, perimeter, major_axis, minor_axis, eccentricity, convex_area, extent,
       variety, count(*) AS copies
FROM {{_usable_grains}}
WHERE variety IS NOT NULL
GROUP BY ALL
