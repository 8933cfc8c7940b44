SELECT site_id, week_start, menu_date, dish AS choice, count(*) AS entries FROM {{order_dates}} GROUP BY ALL
