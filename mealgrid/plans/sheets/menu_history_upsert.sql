SELECT site_id, menu_date, name, price, file_id, min(created_at) OVER dish AS first_listed_at
FROM {{site_rows}}
WHERE name <> ''
WINDOW dish AS (PARTITION BY site_id, menu_date, name)
QUALIFY row_number() OVER (dish ORDER BY created_at DESC, file_id, row_no DESC) = 1
