-- One row per feature row and feature, with the cell under that feature's name and its number.
WITH cells AS (
    SELECT r.delivery_id, r.row_no, feature, len(r.cells) <> len(h.cells) AS is_ragged,
           CASE WHEN len(r.cells) = len(h.cells) THEN r.cells[list_position(h.cells, feature)] END AS cell
    FROM {{_delivery_rows}} r JOIN {{_delivery_rows}} h USING (delivery_id, file_kind), {{_features}}
    WHERE file_kind = 'features' AND h.row_no = 0 AND r.row_no > 0
)
SELECT *, CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS x
FROM cells
