-- Five dishes per open day under every layout, for the enclosing query's "words".
WITH texts AS {{box_texts_of_words}},
slots AS (
    SELECT file_id, layout, week_no, day_no, unnest([0, 1, 2, 3, 4]) AS slot
    FROM texts WHERE field = 'probe' AND text <> ''
)
SELECT slots.*,
    regexp_replace(coalesce(n.text, ''), '\|', '') AS name,
    regexp_replace(coalesce(p.text, ''), '\|', '') AS price_text,
    CASE WHEN regexp_full_match(price_text, '[+-]?[0-9]+') THEN TRY_CAST(price_text AS SMALLINT) END AS price
FROM slots
LEFT JOIN (FROM texts WHERE field = 'name') n USING (file_id, layout, week_no, day_no, slot)
LEFT JOIN (FROM texts WHERE field = 'price') p USING (file_id, layout, week_no, day_no, slot)
