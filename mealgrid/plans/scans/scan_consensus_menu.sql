WITH words AS (FROM ocr_words),
titles AS (
    SELECT file_id, string_agg(text, '' ORDER BY word_seq) AS title
    FROM words WHERE page = 1 AND left_bottom_y BETWEEN 0.04 AND 0.1
    GROUP BY ALL
),
headings AS (SELECT file_id, text AS heading FROM {{box_texts_of_words}} WHERE layout = 'two_page' AND field = 'header'),
ballots AS (
    SELECT title, heading, week_no, day_no, slot, nullif(name, '') AS name, price
    FROM {{dishes_of_words}} JOIN titles USING (file_id) JOIN headings USING (file_id)
    WHERE layout = 'two_page' AND title <> '' AND heading <> ''
),
tallied AS (
    SELECT *, count(name) OVER (PARTITION BY title, heading, week_no, day_no, slot, name) AS for_name,
        count(price) OVER (PARTITION BY title, heading, week_no, day_no, slot, price) AS for_price
    FROM ballots
)
SELECT title, heading, week_no, day_no, slot, count(*) AS scans,
    first(name ORDER BY for_name DESC, name) AS name, max(for_name) AS name_votes,
    first(price ORDER BY for_price DESC, price) AS price, max(for_price) AS price_votes
FROM tallied
GROUP BY title, heading, week_no, day_no, slot
