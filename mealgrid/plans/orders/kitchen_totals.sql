SELECT week_start, dish,
    count(*) FILTER (weekday = 1) AS day1, count(*) FILTER (weekday = 2) AS day2,
    count(*) FILTER (weekday = 3) AS day3, count(*) FILTER (weekday = 4) AS day4,
    count(*) FILTER (weekday = 5) AS day5, count(*) AS portions, count(DISTINCT site_id) AS sites
FROM {{order_lines}} SEMI JOIN {{tab_offers}} USING (site_id, week_start, weekday, dish)
GROUP BY week_start, dish
