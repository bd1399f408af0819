-- Ordered slang rules. A repeated key keeps its first place and its last expansion.
WITH trimmed AS (
    SELECT list_name, line_no,
           regexp_extract(line_text, '(?s)[^\t-\r\x1c-\x1f\x85\p{Z}](.*[^\t-\r\x1c-\x1f\x85\p{Z}])?') AS line
    FROM slang_lines
), halves AS (
    SELECT list_name, line_no,
           CASE WHEN contains(line, ':')
                THEN regexp_extract(line, '(?s)^([^:]*?)[\t-\r\x1c-\x1f\x85\p{Z}]*:[\t-\r\x1c-\x1f\x85\p{Z}]*(.*)', ['k', 'v'])
                ELSE regexp_extract(line, '(?s)^(.*?)[\t-\r\x1c-\x1f\x85\p{Z}]+(.*)', ['k', 'v'])
           END AS half
    FROM trimmed
    WHERE NOT starts_with(line, '#')
)
SELECT list_name,
       (row_number() OVER (PARTITION BY list_name ORDER BY min(line_no)))::INT AS rule_no,
       half.k AS slang_key, arg_max(half.v, line_no) AS expansion
FROM halves
WHERE half.k <> '' AND half.v <> ''
GROUP BY list_name, half.k
