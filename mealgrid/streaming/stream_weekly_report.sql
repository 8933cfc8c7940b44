SELECT site_id, week_start, weekday, dish, menu_date, price, count(DISTINCT form_id) AS portions
FROM {{priced_lines}}
GROUP BY ALL
