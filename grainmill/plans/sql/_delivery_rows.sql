-- The non-empty lines of each file; row 0 is the header.
SELECT delivery_id, file_kind, line,
       row_number() OVER (PARTITION BY delivery_id, file_kind ORDER BY line_no) - 1 AS row_no,
       [trim(cell, ' ') FOR cell IN string_split(line, ',')] AS cells
FROM (SELECT DISTINCT delivery_id, file_kind, line_no, trim(line_text, ' ' || chr(13)) AS line FROM delivery_lines)
WHERE line <> ''
