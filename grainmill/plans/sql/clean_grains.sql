SELECT * FROM {{_clean_grains}}
