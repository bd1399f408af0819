-- How many values of each column of the video sheet are real days or months.
WITH written AS (
    SELECT *, regexp_extract(cell, '^[\t-\r\x1c-\x1f\x85\p{Z}]*([0-9/-]+)[\t-\r\x1c-\x1f\x85\p{Z}]*$', 1) AS text
    FROM {{video_cells}}
), tested AS (
    SELECT column_name, cell,
           kind = 'datetime' OR (
               regexp_full_match(text, '(\d\d?/){1,2}\d{4}|\d{4}-\d\d?-\d\d?|\d{4}/\d\d?')
               AND NOT contains(text, '0000')
               AND try_strptime(text, ['%d/%m/%Y', '%Y-%m-%d', '%m/%d/%Y', '%m/%Y', '%Y/%m'])
                   IS NOT NULL
           ) AS matches
    FROM written
)
SELECT column_name, count(cell) AS value_count, count(cell) FILTER (matches) AS match_count,
       match_count / nullif(value_count, 0) AS match_share,
       coalesce(match_share >= 0.5, false) AS is_date
FROM tested
GROUP BY column_name
