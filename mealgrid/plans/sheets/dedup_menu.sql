SELECT site_id, menu_date, name, price, file_id, row_no
FROM {{site_rows}}
QUALIFY row_number() OVER (PARTITION BY site_id, menu_date, name ORDER BY created_at, file_id, row_no DESC) = 1
