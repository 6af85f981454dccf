WITH counts AS (
    SELECT count(*) AS raw_rows,
           count(*) FILTER (list_count(vector) < 7) AS missing_feature_rows,
           count(*) FILTER (variety IS NULL) AS missing_label_rows,
           count(*) FILTER (list_count(vector) < 7 OR variety IS NULL) AS incomplete_rows,
           (SELECT count(*) FROM {{_clean_grains}}) AS clean_rows
    FROM {{_grain_vectors}}
)
SELECT * EXCLUDE (clean_rows), raw_rows - incomplete_rows - clean_rows AS duplicate_rows, clean_rows
FROM counts
