WITH unshifted AS (WITH words AS (FROM ocr_words) SELECT file_id, nearest_date FROM {{start_dates_of_words}}),
rounded_boxes AS (
    SELECT * REPLACE (round(x0 * 1000) AS x0, round(y0 * 1000) AS y0, round(x1 * 1000) AS x1, round(y1 * 1000) AS y1)
    FROM layout_boxes
),
words AS (
    SELECT * REPLACE (
        round(left_bottom_x * 1000) + dx AS left_bottom_x, round(left_bottom_y * 1000) + dy AS left_bottom_y
    )
    FROM ocr_words JOIN {{layout_calibration}} USING (file_id)
),
shifted AS (
    WITH layout_boxes AS (FROM rounded_boxes)
    FROM {{dishes_of_words}} JOIN {{start_dates_of_words}} USING (file_id)
    WHERE layout = 'two_page'
)
SELECT file_id, week_no, day_no, slot,
    coalesce(shifted.nearest_date, unshifted.nearest_date) + 7 * week_no + day_no AS menu_date, name, price_text, price
FROM shifted JOIN unshifted USING (file_id)
