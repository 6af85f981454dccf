WITH counted AS (
    SELECT *, count(*) OVER study AS n_trials,
           count(*) FILTER (trial_state = 'FAIL' OR cv_accuracy = '-Infinity'::DOUBLE) OVER study AS n_failed
    FROM (SELECT DISTINCT ON (study_id, trial_no) * FROM trials)
    WINDOW study AS (PARTITION BY study_id)
)
SELECT study_id, trial_no, model_family AS best_family, cv_accuracy AS best_cv_accuracy,
       coalesce(map(['best_' || name FOR name IN map_keys(params)], map_values(params)), map()) AS best_params,
       n_trials, n_failed
FROM counted
WHERE trial_state = 'COMPLETE' AND NOT isnan(cv_accuracy)
QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY cv_accuracy DESC, trial_no) = 1
