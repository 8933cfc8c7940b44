SELECT site_id, week_start, weekday, dish, count(*) FILTER (saved_at < week_start - 3) AS reported_portions,
    count(*) AS final_portions, max(saved_at) AS last_saved_at
FROM {{order_lines}}
GROUP BY site_id, week_start, weekday, dish
HAVING final_portions > reported_portions
