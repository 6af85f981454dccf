-- Every grain with its features as a list, in which values that are not finite are null.
SELECT *, [CASE WHEN isfinite(x) THEN x END
           FOR x IN [area, perimeter, major_axis, minor_axis, eccentricity, convex_area, extent]] AS vector
FROM grains
