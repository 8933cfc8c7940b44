SELECT site_id, date_trunc('week', menu_date)::DATE AS week_start, weekday, menu_date, name, price
FROM {{current_menu}}
WHERE week_start > '2023-04-27'
QUALIFY week_start = min(week_start) OVER (PARTITION BY site_id) AND NOT is_holiday
