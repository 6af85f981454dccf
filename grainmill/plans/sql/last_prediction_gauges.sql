WITH ticks AS (
    SELECT job, instance, unnest(generate_series(min(pane), max(pane), INTERVAL 30 SECOND)) AS tick
    FROM {{_calls}}
    GROUP BY job, instance
), setters AS (
    SELECT job, instance, finished_at, max(call_id) AS call_id, arg_max(last_probability, call_id) AS p
    FROM {{_calls}}
    WHERE NOT failed AND isfinite(last_probability)
    GROUP BY ALL
)
SELECT t.job, t.instance, tick, call_id, coalesce(1 - p, 0) AS probability_arvena,
       coalesce(p, 0) AS probability_toskal, coalesce(p <= 0.5, false)::INT AS last_class_arvena
FROM ticks t ASOF LEFT JOIN setters s ON t.job = s.job AND t.instance = s.instance AND tick >= finished_at
