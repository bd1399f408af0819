-- Text and label of the comments that hold anything but white space.
SELECT comment_id, comment AS text, label
FROM car_comments
WHERE regexp_matches(comment, '[^\t-\r\x1c-\x1f\x85\p{Z}]')
