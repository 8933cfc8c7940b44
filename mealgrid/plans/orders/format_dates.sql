SELECT site_id, week_start, weekday,
    strftime(menu_date, '%Y-%m-%d') AS iso_text, strftime(menu_date, '%Y年%m月%d日 (%a)') AS display_text
FROM {{tab_dates}}
