-- Every non-empty line after its file's header, with both as lists of fields.
WITH split AS (
    SELECT file_name, line_no, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           if(is_header AND starts_with(line_text, chr(65279)), line_text[2:], line_text) || ',' AS text
    FROM export_lines WHERE line_text != ''
), unquoted AS (
    SELECT file_name, line_no, is_header,
           CASE WHEN regexp_full_match(text, '(("([^"]|"")*"|[^",]*),)+') THEN
               [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(text, '("(?:[^"]|"")*"|[^",]*),', 1)]
           END AS fields
    FROM split
)
SELECT r.file_name, r.line_no, r.fields, h.fields AS header,
       coalesce(len(r.fields) = len(h.fields), false) AS well_formed
FROM unquoted r JOIN unquoted h ON h.file_name = r.file_name AND h.is_header AND NOT r.is_header
