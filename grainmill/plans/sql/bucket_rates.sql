SELECT job, tick, le, count(*) AS n_instances, sum(rate) AS rate FROM {{_rates}} WHERE le > 0 GROUP BY ALL
