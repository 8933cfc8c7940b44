WITH words AS (FROM ocr_words)
SELECT * FROM {{start_dates_of_words}}
