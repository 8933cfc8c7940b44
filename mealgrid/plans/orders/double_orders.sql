SELECT site_id, user_name, week_start, weekday, count(*) AS portions, count(DISTINCT form_id) AS forms,
    count(DISTINCT dish) AS dishes, first(dish ORDER BY saved_at DESC, form_id DESC) AS latest_dish
FROM {{order_lines}}
WHERE user_name <> ''
GROUP BY ALL
HAVING portions >= 2
