SELECT site_id, date_trunc('week', menu_date)::DATE AS week_start, weekday, menu_date, name, price
FROM {{business_days}}
WHERE weekday <= 5
