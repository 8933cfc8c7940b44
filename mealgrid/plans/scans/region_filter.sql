SELECT file_id, page, region, word_seq, text
FROM ocr_words
JOIN (VALUES ('title', 0.4, 0.04, 0.6, 0.1), ('first_day', 0.02, 0.16, 0.21, 0.286), ('footer', 0, 0.9, 1, 1))
    AS regions (region, x0, y0, x1, y1)
    ON left_bottom_x BETWEEN x0::DOUBLE AND x1::DOUBLE AND left_bottom_y BETWEEN y0::DOUBLE AND y1::DOUBLE
