WITH days AS {{form_days}}
SELECT form_id, 0 AS weekday, 'no_user' AS fault, site_id, week_start, NULL::VARCHAR AS dish
FROM days WHERE coalesce(user_name, '') = ''
UNION
SELECT form_id, 0, 'bad_opt_in', site_id, week_start, NULL
FROM days WHERE coalesce(opt_in, '') NOT IN ('あり', 'なし')
UNION
SELECT form_id, 0, 'ignored_choices', site_id, week_start, NULL
FROM days WHERE opt_in IS DISTINCT FROM 'あり' AND dish <> ''
UNION
SELECT form_id, weekday, CASE WHEN menu_date IS NULL THEN 'closed_day' ELSE 'unknown_dish' END,
    site_id, week_start, dish
FROM {{this_week_orders}} ANTI JOIN {{tab_offers}} USING (site_id, week_start, weekday, dish)
