SELECT grain_id, (dense_rank() OVER (ORDER BY variety) - 1)::INT AS label_code, variety AS decoded,
       (dense_rank() OVER (ORDER BY variety) = 2)::INT AS is_positive
FROM grains
WHERE variety IS NOT NULL
