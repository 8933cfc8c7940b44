SELECT site_id, menu_date, name, file_id, price, weekday, is_holiday,
    create_due, update_this_week, update_next_week, notice_check_lunch, report_next_week
FROM {{site_rows}}
WHERE file_id IN (SELECT file_id FROM {{recent_files}} WHERE folder = 'sheet' AND is_used)
QUALIFY row_number() OVER (PARTITION BY site_id, menu_date, name ORDER BY created_at, file_id, row_no DESC) = 1
