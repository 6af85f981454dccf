-- The latest entry of each run, kind and key.
SELECT *, CASE WHEN isfinite(number_value) THEN number_value END AS finite_value
FROM run_log
QUALIFY row_number() OVER (PARTITION BY run_id, entry_kind, entry_key ORDER BY logged_at DESC, entry_id DESC) = 1
