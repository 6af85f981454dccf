SELECT job, instance, metric, tick, n_samples, increase, rate FROM {{_rates}} WHERE le = 0
