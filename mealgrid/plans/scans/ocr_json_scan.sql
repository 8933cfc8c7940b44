WITH counted AS (SELECT file_id, count(*) AS word_count FROM {{flatten_words}} GROUP BY ALL)
SELECT file_id, site_id, deliveries,
    CASE WHEN body IS NULL THEN 'missing' WHEN d.responses IS NULL THEN 'broken'
        WHEN word_count IS NULL THEN 'no_text' ELSE 'ok' END AS status,
    len(d.responses)::INTEGER AS responses,
    len([r FOR r IN d.responses IF r.fullTextAnnotation IS NULL])::INTEGER AS failed_responses,
    len(flatten([r.fullTextAnnotation.pages FOR r IN d.responses]))::INTEGER AS pages,
    CASE WHEN d.responses IS NOT NULL THEN coalesce(word_count, 0)::INTEGER END AS words
FROM {{parsed_documents}} d LEFT JOIN counted USING (file_id)
