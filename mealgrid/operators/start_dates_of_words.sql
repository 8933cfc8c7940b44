-- Both readings of the heading of each document in the enclosing query's "words".
WITH uploads AS (
    SELECT file_id, coalesce(heading, '') AS heading, month_day, created_at::DATE AS uploaded
    FROM (SELECT DISTINCT file_id FROM words)
    LEFT JOIN {{headings_of_words}} USING (file_id)
    LEFT JOIN menu_files USING (file_id)
)
SELECT file_id, heading,
    TRY_CAST(year(uploaded + INTERVAL 1 MONTH) || month_day AS DATE) AS start_date,
    TRY_CAST((year(uploaded) + years) || month_day AS DATE) AS nearest_date
FROM (SELECT *, unnest([-1, 0, 1]) AS years FROM uploads)
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY abs(nearest_date - uploaded) NULLS LAST, years) = 1
