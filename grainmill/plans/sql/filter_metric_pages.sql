WITH lines AS (
    SELECT scrape_id, unnest(string_split(body, chr(10))) AS line,
           generate_subscripts(string_split(body, chr(10)), 1) AS line_no
    FROM (SELECT DISTINCT scrape_id, body FROM scrape_pages WHERE http_status = 200 AND body IS NOT NULL)
), families AS (
    SELECT *, last_value(CASE WHEN starts_with(line, '# HELP ') THEN split_part(line, ' ', 3) END IGNORE NULLS)
              OVER (PARTITION BY scrape_id ORDER BY line_no) AS family
    FROM lines
), marked AS (
    SELECT *, line <> '' AND regexp_matches(family, '^(prediction_|model_|inference_up|last_predicted_class)') AS kept
    FROM families
)
SELECT scrape_id, count(*) FILTER (kept AND starts_with(line, '# HELP '))::INT AS n_families,
       count(*) FILTER (kept AND NOT starts_with(line, '#'))::INT AS n_samples,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (kept), '') AS page_text
FROM marked
GROUP BY scrape_id
