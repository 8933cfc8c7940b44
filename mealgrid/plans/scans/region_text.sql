SELECT file_id, page, region, count(word_seq) AS word_count,
    coalesce(string_agg(text, '' ORDER BY word_seq), '') AS text
FROM (SELECT DISTINCT file_id, page, unnest(['title', 'first_day', 'footer']) AS region FROM ocr_words)
LEFT JOIN {{region_filter}} USING (file_id, page, region)
GROUP BY file_id, page, region
