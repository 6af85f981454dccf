WITH used AS {{_labelled_predictions}}, classes AS (
    SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS code
    FROM (SELECT actual AS label FROM used UNION SELECT predicted FROM used)
), cells AS (
    SELECT run_id, a.label AS actual, p.label AS predicted, a.code AS actual_index, p.code AS predicted_index
    FROM (SELECT DISTINCT run_id FROM used), classes a, classes p
)
SELECT cells.*, count(example_id) AS n
FROM cells LEFT JOIN used USING (run_id, actual, predicted)
GROUP BY ALL
