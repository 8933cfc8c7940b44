-- The scheduled menus of the enclosing query's "documents" (site_id, file_id, seen_on).
WITH words AS {{flatten_words}},
dishes AS (
    SELECT site_id, file_id, slot, name, price,
        TRY_CAST(year(seen_on + INTERVAL 1 MONTH) || month_day AS DATE) + 7 * week_no + day_no AS menu_date
    FROM documents JOIN {{headings_of_words}} USING (file_id) JOIN {{dishes_of_words}} USING (file_id)
    WHERE layout = 'standard'
),
listed AS (SELECT DISTINCT file_id, menu_date FROM dishes WHERE menu_date IS NOT NULL)
SELECT site_id, file_id, period, menu_date, slot, name, price, weekday, is_holiday,
    create_due, update_this_week, update_next_week, notice_check_lunch, report_next_week
FROM dishes JOIN {{calendar_of_listed}} USING (file_id, menu_date)
