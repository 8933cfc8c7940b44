WITH words AS (FROM ocr_words), dishes AS {{dishes_of_words}}
SELECT file_id, week_no, day_no, slot,
    CASE WHEN o.layout IS NULL THEN 'added' WHEN n.layout IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.name AS old_name, o.price AS old_price, n.name AS new_name, n.price AS new_price
FROM (FROM dishes WHERE layout = 'standard') o
FULL JOIN (FROM dishes WHERE layout = 'two_page') n USING (file_id, week_no, day_no, slot)
WHERE o.name IS DISTINCT FROM n.name OR o.price IS DISTINCT FROM n.price
