-- The feature names and their positions.
SELECT unnest(['area', 'perimeter', 'major_axis', 'minor_axis', 'eccentricity', 'convex_area', 'extent']) AS feature,
       unnest(range(7))::INT AS position
