SELECT file_id, menu_date, weekday, is_holiday FROM {{sheet_calendar}}
