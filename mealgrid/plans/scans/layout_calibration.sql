WITH shifts AS (
    SELECT *, unnest([-12, -8, -4, 0, 4, 8, 12]) AS dy
    FROM (SELECT file_id, unnest([-12, -8, -4, 0, 4, 8, 12]) AS dx FROM (SELECT DISTINCT file_id FROM ocr_words))
),
-- Every whole point that exactly one price box holds.
targets AS (
    SELECT page, x, y
    FROM (
        SELECT *, unnest(generate_series(round(y0 * 1000)::INTEGER, round(y1 * 1000)::INTEGER)) AS y
        FROM (
            SELECT *, unnest(generate_series(round(x0 * 1000)::INTEGER, round(x1 * 1000)::INTEGER)) AS x
            FROM layout_boxes WHERE layout = 'two_page' AND field = 'price'
        )
    )
    GROUP BY ALL HAVING count(*) = 1
),
moved AS (
    SELECT file_id, dx, dy, page, round(left_bottom_x * 1000) + dx AS x, round(left_bottom_y * 1000) + dy AS y
    FROM ocr_words JOIN shifts USING (file_id)
    WHERE regexp_full_match(text, '[0-9]+')
),
scores AS (
    SELECT file_id, dx, dy, count(page) AS score
    FROM shifts LEFT JOIN (FROM moved SEMI JOIN targets USING (page, x, y)) USING (file_id, dx, dy)
    GROUP BY ALL
)
SELECT file_id, dx, dy,
    max(score) FILTER (dx = 0 AND dy = 0) OVER (PARTITION BY file_id) AS score_before, score AS score_after
FROM scores
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY score DESC, abs(dx) + abs(dy), dx, dy) = 1
