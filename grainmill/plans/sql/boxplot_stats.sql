SELECT feature, n, q25 AS q1, q50 AS median, q75 AS q3,
       least(min(x) FILTER (x >= fence_low), q25) AS whisker_low,
       greatest(max(x) FILTER (x <= fence_high), q75) AS whisker_high,
       count(*) FILTER (x < fence_low) AS outliers_low, count(*) FILTER (x > fence_high) AS outliers_high
FROM {{_fenced_values}}
GROUP BY feature, n, q25, q50, q75
