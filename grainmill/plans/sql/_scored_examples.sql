-- Holdout rows with an actual label and a finite probability, each once.
SELECT DISTINCT *, actual = 'Toskal' AS is_positive
FROM holdout_scores
WHERE actual IS NOT NULL AND isfinite(probability)
