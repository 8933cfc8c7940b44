WITH words AS (FROM ocr_words)
SELECT file_id, week_no, day_no, text AS probe_text
FROM {{box_texts_of_words}}
WHERE layout = 'standard' AND field = 'probe' AND text <> ''
