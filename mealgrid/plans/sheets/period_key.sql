SELECT file_id, min(menu_date) AS first_date, strftime(min(menu_date) + 7, '%Y%m') AS period
FROM {{typed_menu}}
GROUP BY file_id
