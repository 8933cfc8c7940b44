-- The order lines that have a tab, with its date and its price for the dish, if any.
SELECT l.*, menu_date, strftime(menu_date, '%Y%m') AS month, price
FROM {{order_lines}} l
JOIN {{tab_dates}} USING (site_id, week_start, weekday)
LEFT JOIN {{tab_offers}} USING (site_id, week_start, weekday, dish)
