SELECT variety, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share, min(grain_id) AS first_grain_id,
       (row_number() OVER (ORDER BY min(grain_id)) - 1)::INT AS seen_position,
       (row_number() OVER (ORDER BY variety) - 1)::INT AS sorted_position
FROM grains
WHERE variety IS NOT NULL
GROUP BY variety
