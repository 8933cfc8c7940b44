-- Every offer with the portions ordered of it.
SELECT site_id, week_start, weekday, dish, count(form_id) AS portions
FROM {{tab_offers}} LEFT JOIN {{order_lines}} USING (site_id, week_start, weekday, dish)
GROUP BY ALL
