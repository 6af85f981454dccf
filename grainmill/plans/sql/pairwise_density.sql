SELECT a.feature AS feature_x, b.feature AS feature_y, variety, a.bin AS bin_x, b.bin AS bin_y, count(*) AS n
FROM {{_labelled_bins}} a JOIN {{_labelled_bins}} b USING (grain_id, variety)
WHERE a.position < b.position
GROUP BY ALL
