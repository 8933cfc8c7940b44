-- The heading of each document in the enclosing query's "words"; if well-formed, also as '-M-d'.
SELECT file_id, text AS heading,
    CASE WHEN regexp_full_match(text, '[0-9]{1,2}月[0-9]{1,2}日')
        THEN '-' || replace(replace(text, '月', '-'), '日', '') END AS month_day
FROM {{box_texts_of_words}}
WHERE layout = 'standard' AND field = 'header'
