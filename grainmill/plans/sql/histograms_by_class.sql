SELECT feature, variety, shown::INT AS bin, lo + shown * (hi - lo) / 30 AS bin_start,
       count(*) FILTER (binned.bin = shown) AS n
FROM {{_labelled_bins}} binned, range(30) bins(shown)
GROUP BY feature, variety, shown, lo, hi
