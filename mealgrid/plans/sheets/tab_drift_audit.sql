WITH sources AS {{site_rows}}
SELECT t.site_id, t.week_start, t.weekday, t.row_no, t.menu_date, t.name, t.price,
    CASE WHEN t.menu_date <> t.week_start + t.weekday - 1 THEN 'wrong_date'
        WHEN count(s.file_id) = 0 THEN 'not_on_sheet'
        WHEN NOT bool_or(s.price IS NOT DISTINCT FROM t.price) THEN 'price_differs' END AS problem
FROM day_tabs t LEFT JOIN sources s ON s.site_id = t.site_id AND s.menu_date = t.menu_date AND s.name = t.name
GROUP BY t.site_id, t.week_start, t.weekday, t.row_no, t.menu_date, t.name, t.price
HAVING problem IS NOT NULL
