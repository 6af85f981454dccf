WITH features AS (
    SELECT delivery_id, row_no,
           max(x) FILTER (feature = 'area') AS area,
           max(x) FILTER (feature = 'perimeter') AS perimeter,
           max(x) FILTER (feature = 'major_axis') AS major_axis,
           max(x) FILTER (feature = 'minor_axis') AS minor_axis,
           max(x) FILTER (feature = 'eccentricity') AS eccentricity,
           max(x) FILTER (feature = 'convex_area') AS convex_area,
           max(x) FILTER (feature = 'extent') AS extent
    FROM {{_delivery_cells}}
    GROUP BY ALL
), targets AS (
    SELECT delivery_id, row_no, nullif(line, 'NA') AS variety
    FROM {{_delivery_rows}}
    WHERE file_kind = 'targets' AND row_no > 0
)
SELECT * FROM features FULL JOIN targets USING (delivery_id, row_no)
