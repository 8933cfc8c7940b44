SELECT *, isodow(menu_date)::INTEGER AS weekday, date_trunc('week', menu_date)::DATE AS week_start
FROM {{distinct_dates}}
