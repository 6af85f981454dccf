SELECT grain_id, feature, x AS measured, CASE WHEN x < fence_low THEN 'low' ELSE 'high' END AS side,
       CASE WHEN x < fence_low THEN fence_low ELSE fence_high END AS fence, variety
FROM {{_fenced_values}}
WHERE x < fence_low OR x > fence_high
