WITH first_rows AS (
    SELECT *, row_number() OVER (ORDER BY grain_id)::INT AS sample_no
    FROM {{_grain_scores}}
    WHERE is_newest AND s IS NOT NULL
)
SELECT sample_no, grain_id, vector AS features, probability, predicted,
       printf('sample %d: pred=%s (proba %.3f/%.3f)', sample_no, predicted, 1 - probability, probability) AS report_line
FROM first_rows
WHERE sample_no <= 5
