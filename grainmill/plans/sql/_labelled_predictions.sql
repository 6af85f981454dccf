-- Holdout rows with both labels, each once.
SELECT DISTINCT * FROM holdout_scores WHERE actual IS NOT NULL AND predicted IS NOT NULL
