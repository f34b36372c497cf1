-- Each non-empty line's fields, taken off its front one at a time. Lines with broken quoting drop out.
WITH RECURSIVE reading AS (
    SELECT file_id, line_no, line_text || ',' AS rest, []::VARCHAR[] AS fields
    FROM supply_file_lines WHERE line_text <> ''
    UNION ALL
    SELECT file_id, line_no, rest[length(field) + 1:],
           list_append(fields, if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2]))
    FROM (
        SELECT *, if(rest[1] = '"', regexp_extract(rest, '^"([^"]|"")*",'), rest[:strpos(rest, ',')]) AS field
        FROM reading
    )
    WHERE field <> ''
)
SELECT file_id, line_no, fields FROM reading WHERE rest = ''
