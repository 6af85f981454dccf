WITH counts AS (
    SELECT count(*) AS total_rows,
           [count(grain_id), count(*) FILTER (NOT isnan(area)), count(*) FILTER (NOT isnan(perimeter)),
            count(*) FILTER (NOT isnan(major_axis)), count(*) FILTER (NOT isnan(minor_axis)),
            count(*) FILTER (NOT isnan(eccentricity)), count(*) FILTER (NOT isnan(convex_area)),
            count(*) FILTER (NOT isnan(extent)), count(variety)] AS filled
    FROM grains
), described AS (
    SELECT 'grain_id' AS column_name, 0 AS position, 'bigint' AS data_type, true AS is_numeric, 'id' AS role
    UNION ALL SELECT feature, position + 1, 'double', true, 'feature' FROM {{_features}}
    UNION ALL SELECT 'variety', 8, 'string', false, 'label'
)
SELECT described.*, total_rows, 9 AS total_columns, filled[position + 1] AS present,
       total_rows - filled[position + 1] AS missing
FROM described, counts
