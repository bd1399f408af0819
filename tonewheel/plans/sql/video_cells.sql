-- Every cell of the video sheet as text, with the kind of its column. NaN is null.
SELECT column_name, cell,
       CASE WHEN column_name IN ('video_id', 'view_count', 'rating') THEN 'numeric'
            WHEN column_name IN ('listed_on', 'fetched_at') THEN 'datetime'
            ELSE 'categorical' END AS kind
FROM (
    SELECT COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (if(isnan(rating), NULL, rating + 0) AS rating) FROM review_videos)
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
