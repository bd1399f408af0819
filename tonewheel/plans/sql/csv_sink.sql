-- Comments as they read back from CSV: unchanged, except that empty strings are null.
SELECT comment_id, nullif(split, '') AS split, nullif(brand, '') AS brand,
       nullif(model, '') AS model, nullif(version, '') AS version, nullif("year", '') AS "year",
       nullif(segment, '') AS segment, nullif(comment, '') AS comment, nullif(label, '') AS label
FROM car_comments
