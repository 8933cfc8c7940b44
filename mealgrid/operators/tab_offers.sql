-- Each dish of each tab at its lowest price.
SELECT site_id, week_start, weekday, name AS dish, min(price) AS price
FROM day_tabs
WHERE name <> ''
GROUP BY ALL
