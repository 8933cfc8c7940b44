-- The text of every box of every layout, for the enclosing query's "words".
SELECT file_id, layout, field, week_no, day_no, slot, string_agg(text, '' ORDER BY word_seq) AS text
FROM words w JOIN layout_boxes b
    ON w.page = b.page AND left_bottom_x BETWEEN x0 AND x1 AND left_bottom_y BETWEEN y0 AND y1
GROUP BY ALL
