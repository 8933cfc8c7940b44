SELECT * FROM {{next_week_menu}} WHERE weekday <= 5
