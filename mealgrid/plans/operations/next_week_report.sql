WITH menu AS {{next_week_menu}},
lines AS (SELECT site_id, week_start, week_start + weekday - 1 AS menu_date, dish AS name FROM {{order_lines}})
SELECT site_id, menu_date, name AS dish, price, count(*) AS portions
FROM (FROM lines SEMI JOIN menu USING (site_id, week_start, menu_date))
LEFT JOIN menu USING (site_id, week_start, menu_date, name)
GROUP BY ALL
