SELECT form_id, site_id, week_start, user_name, weekday, dish FROM {{order_lines}}
