SELECT site_id, menu_date, name, price, file_id, created_at, row_no FROM {{site_rows}}
