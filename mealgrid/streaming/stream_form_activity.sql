SELECT site_id, date_trunc('hour', saved_at) AS hour_start, count(DISTINCT form_id) AS forms,
    count(DISTINCT form_id) FILTER (opt_in = 'あり') AS opt_ins,
    count(*) FILTER (opt_in = 'あり' AND dish <> '') AS portions
FROM (SELECT DISTINCT * FROM {{form_days}})
GROUP BY site_id, hour_start
