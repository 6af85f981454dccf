WITH sizes AS (
    SELECT delivery_id,
           count(*) FILTER (file_kind = 'features' AND row_no > 0) AS feature_rows,
           count(*) FILTER (file_kind = 'targets' AND row_no > 0) AS target_rows
    FROM {{_delivery_rows}}
    GROUP BY ALL
), headers AS (
    SELECT delivery_id, count(*) FILTER (NOT list_contains(cells, feature)) AS missing_columns
    FROM {{_delivery_rows}}, {{_features}}
    WHERE file_kind = 'features' AND row_no = 0
    GROUP BY ALL
), cells AS (
    SELECT delivery_id, r.row_no, len(r.cells) <> len(h.cells) AS is_ragged,
           unnest(h.cells) AS name, unnest(r.cells) AS cell
    FROM {{_delivery_rows}} r JOIN {{_delivery_rows}} h USING (delivery_id, file_kind)
    WHERE file_kind = 'features' AND h.row_no = 0 AND r.row_no > 0
), judged AS (
    SELECT *, NOT is_ragged AND name IN (SELECT feature FROM {{_features}}) AS is_checked,
           cell IN ('', 'NA', 'NaN') AS is_missing,
           regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false) AS is_number
    FROM cells
), faults AS (
    SELECT delivery_id, count(DISTINCT row_no) FILTER (is_ragged) AS ragged_rows,
           count(*) FILTER (is_checked AND is_missing) AS missing_cells,
           count(*) FILTER (is_checked AND NOT is_missing AND NOT is_number) AS bad_cells
    FROM judged
    GROUP BY ALL
), verdicts AS (
    SELECT delivery_id, coalesce(feature_rows, 0) AS feature_rows, coalesce(target_rows, 0) AS target_rows,
           coalesce(missing_columns, 7)::INT AS missing_columns, coalesce(ragged_rows, 0) AS ragged_rows,
           coalesce(missing_cells, 0) AS missing_cells, coalesce(bad_cells, 0) AS bad_cells
    FROM (SELECT DISTINCT delivery_id FROM delivery_lines)
    LEFT JOIN sizes USING (delivery_id) LEFT JOIN headers USING (delivery_id) LEFT JOIN faults USING (delivery_id)
)
SELECT *, feature_rows = target_rows AND feature_rows > 0 AND missing_columns + ragged_rows + bad_cells = 0 AS is_valid
FROM verdicts
