WITH words AS {{flatten_words}}
SELECT DISTINCT file_id, coalesce(heading, '') AS heading,
    TRY_CAST(year(finished_at + INTERVAL 1 MONTH) || month_day AS DATE) AS start_date
FROM ocr_docs LEFT JOIN {{headings_of_words}} USING (file_id)
