SELECT site_id, week_start, user_name, form_id, opt_in,
    menu_day1, menu_day2, menu_day3, menu_day4, menu_day5, saved_at
FROM order_forms
WHERE user_name <> ''
QUALIFY row_number() OVER (PARTITION BY site_id, week_start, user_name ORDER BY saved_at DESC, form_id DESC) = 1
