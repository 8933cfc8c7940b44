WITH units AS (
    SELECT field, page, week_no, day_no, floor(COLUMNS('[xy][01]') * 1000 + 0.5)
    FROM layout_boxes WHERE layout = 'two_page'
),
date_boxes AS (
    SELECT p.page, p.week_no, p.day_no, h.x0 + p.x0 - f.x0 AS x0, h.x1 + p.x0 - f.x0 AS x1,
        h.y0 + p.y0 - f.y0 AS y0, h.y1 + p.y0 - f.y0 AS y1
    FROM units p, units h, units f
    WHERE p.field = 'probe' AND h.field = 'header' AND f.field = 'probe' AND f.week_no = 0 AND f.day_no = 0
),
texts AS (
    SELECT file_id, 7 * week_no + day_no AS days_in, string_agg(text, '' ORDER BY word_seq) AS text
    FROM ocr_words w JOIN date_boxes b ON w.page = b.page
        AND floor(left_bottom_x * 1000 + 0.5) BETWEEN x0 AND x1 AND floor(left_bottom_y * 1000 + 0.5) BETWEEN y0 AND y1
    GROUP BY ALL
),
readings AS (
    SELECT file_id, days_in,
        TRY_CAST((year(created_at) + years) || '-' || replace(replace(text, '月', '-'), '日', '') AS DATE) AS printed
    FROM texts JOIN menu_files USING (file_id), (VALUES (-1), (0), (1)) AS adjacent(years)
    WHERE regexp_full_match(text, '[0-9]{1,2}月[0-9]{1,2}日') AND printed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, days_in ORDER BY abs(printed - created_at::DATE), years) = 1
),
winners AS (
    SELECT file_id, printed - days_in AS start_date, count(*) AS votes,
        sum(count(*)) OVER (PARTITION BY file_id) AS dated_days
    FROM readings
    GROUP BY file_id, start_date
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY votes DESC, start_date) = 1
)
SELECT file_id, start_date, coalesce(votes, 0)::INTEGER AS votes, coalesce(dated_days, 0)::INTEGER AS dated_days,
    CASE WHEN start_date IS NULL THEN 'undated' WHEN printed IS NULL THEN 'recovered'
        WHEN printed = start_date THEN 'confirmed' ELSE 'corrected' END AS status
FROM (SELECT DISTINCT file_id FROM ocr_words)
LEFT JOIN winners USING (file_id)
LEFT JOIN (FROM readings WHERE days_in = 0) USING (file_id)
