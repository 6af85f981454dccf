SELECT study_id, trial_no, (row_number() OVER so_far - 1)::INT AS position, cv_accuracy,
       max(cv_accuracy) OVER so_far AS best_so_far,
       coalesce(cv_accuracy > max(cv_accuracy) OVER earlier, true) AS improved
FROM (SELECT DISTINCT study_id, trial_no, cv_accuracy FROM trials WHERE NOT isnan(cv_accuracy))
WINDOW so_far AS (PARTITION BY study_id ORDER BY trial_no),
       earlier AS (PARTITION BY study_id ORDER BY trial_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
