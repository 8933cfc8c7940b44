SELECT form_id, site_id, week_start, weekday, menu_date, user_name, dish
FROM {{order_lines}} LEFT JOIN {{tab_dates}} USING (site_id, week_start, weekday)
