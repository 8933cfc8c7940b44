SELECT file_id, week_no, day_no, slot, start_date + 7 * week_no + day_no AS menu_date, name, price_text, price
FROM (WITH words AS (FROM ocr_words) FROM {{dishes_of_words}})
JOIN {{header_dates}} USING (file_id)
WHERE layout = 'standard'
