SELECT site_id, week_start, menu_date, dish,
    (
        SELECT min(price) FROM day_tabs t
        WHERE t.site_id = c.site_id AND t.week_start = c.week_start
            AND t.menu_date = c.menu_date AND t.name = c.dish
    ) AS price,
    portions
FROM (SELECT site_id, week_start, menu_date, dish, count(*) AS portions FROM {{priced_lines}} GROUP BY ALL) c
