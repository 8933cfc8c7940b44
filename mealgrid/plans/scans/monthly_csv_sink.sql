WITH dishes AS {{extract_menu}},
listed AS (SELECT DISTINCT file_id, menu_date FROM dishes WHERE menu_date IS NOT NULL)
SELECT site_id, file_id, period, menu_date, slot, name, price, weekday, is_holiday,
    create_due, update_this_week, update_next_week, notice_check_lunch, report_next_week
FROM dishes JOIN {{calendar_of_listed}} USING (file_id, menu_date) JOIN menu_files USING (file_id)
