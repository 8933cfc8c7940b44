WITH words AS (FROM ocr_words)
SELECT file_id, field, week_no, day_no, slot, text, regexp_replace(text, '\|', '') AS stripped_text
FROM {{box_texts_of_words}}
WHERE layout = 'standard' AND field IN ('name', 'price')
