-- Comments per split and label, with all subtotals.
SELECT 'split_label' AS grain, split, label, count(*) AS row_count FROM car_comments GROUP BY ALL
UNION ALL SELECT 'split', split, NULL, count(*) FROM car_comments GROUP BY split
UNION ALL SELECT 'label', NULL, label, count(*) FROM car_comments GROUP BY label
UNION ALL SELECT 'total', NULL, NULL, count(*) FROM car_comments
