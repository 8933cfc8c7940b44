SELECT form_id, site_id, week_start, user_name, weekday, dish, opt_in FROM {{form_days}}
