SELECT site_id, week_start, row_number() OVER (sheet ORDER BY saved_at, form_id)::INTEGER AS position,
    form_id, user_name, opt_in, greatest(count(*) OVER sheet - 9, 0) AS forms_ignored
FROM (SELECT DISTINCT * FROM order_forms)
WINDOW sheet AS (PARTITION BY site_id, week_start)
QUALIFY position <= 9
