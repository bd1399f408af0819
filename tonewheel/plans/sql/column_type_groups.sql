-- The kind of each column of the video sheet, with its filled, missing and distinct values.
SELECT column_name, kind, (count(*) OVER (PARTITION BY kind))::INT AS kind_size,
       count(cell) AS filled_count, count(*) - count(cell) AS missing_count,
       count(DISTINCT cell) AS distinct_count
FROM {{video_cells}}
GROUP BY column_name, kind
