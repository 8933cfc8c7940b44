SELECT file_id, menu_date, row_no, name, price, c.* EXCLUDE (file_id, menu_date)
FROM {{typed_menu}} JOIN {{sheet_calendar}} c USING (file_id, menu_date)
