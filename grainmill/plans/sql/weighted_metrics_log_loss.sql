WITH used AS {{_labelled_predictions}}, per_class AS (
    SELECT run_id, count(*) FILTER (actual = label) AS support, count(*) FILTER (predicted = label) AS claimed,
           count(*) FILTER (actual = label AND predicted = label) AS hits
    FROM used JOIN (SELECT DISTINCT run_id, actual AS label FROM used) USING (run_id)
    GROUP BY run_id, label
), losses AS (
    SELECT run_id, avg(-ln(least(greatest(CASE WHEN actual = 'Toskal' THEN probability ELSE 1 - probability END,
                                          pow(2, -52)), 1 - pow(2, -52)))) AS log_loss
    FROM used
    WHERE probability BETWEEN 0 AND 1
    GROUP BY run_id
)
SELECT run_id, sum(support)::BIGINT AS n,
       sum(support * coalesce(hits / nullif(claimed, 0), 0)) / n AS weighted_precision,
       sum(hits) / n AS weighted_recall, sum(support * 2 * hits / (support + claimed)) / n AS weighted_f1, log_loss
FROM per_class LEFT JOIN losses USING (run_id)
GROUP BY run_id, log_loss
