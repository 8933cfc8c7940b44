SELECT file_id, word_seq, field, week_no, day_no, slot, text
FROM ocr_words JOIN layout_boxes USING (page)
WHERE layout = 'standard' AND left_bottom_x BETWEEN x0 AND x1 AND left_bottom_y BETWEEN y0 AND y1
