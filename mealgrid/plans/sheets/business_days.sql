SELECT site_id, menu_date, name, price, weekday
FROM {{site_rows}} SEMI JOIN {{dedup_menu}} USING (file_id, row_no)
WHERE cells[5] = 'FALSE'
