-- Each call at every tick whose five-minute window holds it.
SELECT *, unnest(generate_series(pane, pane + INTERVAL 270 SECOND, INTERVAL 30 SECOND)) AS tick FROM {{_calls}}
