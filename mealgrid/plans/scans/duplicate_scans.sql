SELECT file_id, min(file_id) OVER same AS first_file_id, count(*) OVER same AS copies, len(content) AS word_count
FROM (SELECT file_id, list({page: page, text: text} ORDER BY word_seq) AS content FROM ocr_words GROUP BY ALL)
WINDOW same AS (PARTITION BY content)
