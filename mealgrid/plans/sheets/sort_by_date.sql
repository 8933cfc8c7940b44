SELECT site_id, menu_date, name, price,
    row_number() OVER (PARTITION BY site_id ORDER BY menu_date, name NULLS FIRST) AS position
FROM {{dedup_menu}}
