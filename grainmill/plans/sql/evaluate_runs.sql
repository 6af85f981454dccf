WITH counts AS (
    SELECT run_id, count(*) AS n,
           count(*) FILTER (actual = 'Toskal' AND predicted = 'Toskal') AS tp,
           count(*) FILTER (actual <> 'Toskal' AND predicted = 'Toskal') AS fp,
           count(*) FILTER (actual = 'Toskal' AND predicted <> 'Toskal') AS fn,
           count(*) FILTER (actual <> 'Toskal' AND predicted <> 'Toskal') AS tn,
           count(*) FILTER (actual = predicted) / count(*) AS accuracy
    FROM {{_labelled_predictions}}
    GROUP BY run_id
), areas AS (
    SELECT run_id, avg((1 + sign(p.probability - q.probability)) / 2) AS area
    FROM {{_scored_examples}} p JOIN {{_scored_examples}} q USING (run_id)
    WHERE p.is_positive AND NOT q.is_positive AND p.predicted IS NOT NULL AND q.predicted IS NOT NULL
    GROUP BY run_id
), experiments AS (
    SELECT run_id, last(experiment ORDER BY logged_at, entry_id) AS experiment FROM run_log GROUP BY run_id
)
SELECT run_id, experiment, n, tp, fp, fn, tn, accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       coalesce(area, 'NaN') AS roc_auc
FROM counts LEFT JOIN areas USING (run_id) LEFT JOIN experiments USING (run_id)
