-- The date in the top row of each tab.
SELECT site_id, week_start, weekday, menu_date
FROM day_tabs
QUALIFY row_number() OVER (PARTITION BY site_id, week_start, weekday ORDER BY row_no) = 1
