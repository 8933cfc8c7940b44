SELECT form_id, site_id, week_start, user_name, weekday, dish, menu_date
FROM {{form_days}} LEFT JOIN {{tab_dates}} USING (site_id, week_start, weekday)
WHERE opt_in = 'あり'
