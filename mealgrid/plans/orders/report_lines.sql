SELECT site_id, week_start, menu_date, dish,
    concat_ws(' ', strftime(menu_date, '%Y年%m月%d日 (%a)'), dish, price, portions || '個') AS line
FROM {{weekly_report}}
