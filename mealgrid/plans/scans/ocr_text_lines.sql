WITH RECURSIVE links AS MATERIALIZED (
    SELECT file_id, a.word_seq AS word_seq, b.word_seq AS neighbour
    FROM ocr_words a JOIN ocr_words b USING (file_id, page)
    WHERE abs(a.left_bottom_y - b.left_bottom_y) < 0.0045 AND abs(a.left_bottom_x - b.left_bottom_x) < 0.2005
),
reached (file_id, word_seq, origin) AS (
    SELECT file_id, word_seq, word_seq FROM ocr_words
    UNION
    SELECT file_id, neighbour, origin FROM reached JOIN links USING (file_id, word_seq) WHERE origin < neighbour
)
SELECT file_id, page, first_word_seq, count(*) AS word_count,
    min(left_bottom_x) AS left_x, max(left_bottom_y) AS bottom_y,
    string_agg(text, ' ' ORDER BY left_bottom_x, word_seq) AS text
FROM ocr_words
JOIN (SELECT file_id, word_seq, min(origin) AS first_word_seq FROM reached GROUP BY ALL) USING (file_id, word_seq)
GROUP BY ALL
