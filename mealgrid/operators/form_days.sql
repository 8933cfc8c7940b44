-- Five rows for every row of order_forms.
SELECT form_id, site_id, week_start, user_name, opt_in, saved_at,
    unnest([1, 2, 3, 4, 5]) AS weekday,
    unnest([menu_day1, menu_day2, menu_day3, menu_day4, menu_day5]) AS dish
FROM order_forms
