WITH weeks AS (
    SELECT site_id, week_start, count(DISTINCT user_name) AS respondents,
        count(DISTINCT user_name) FILTER (opt_in = 'あり') AS diners
    FROM order_forms WHERE user_name <> '' GROUP BY site_id, week_start
)
SELECT *, diners / respondents AS opt_in_rate,
    diners - (SELECT e.diners FROM weeks e WHERE e.site_id = w.site_id AND e.week_start = w.week_start - 7)
        AS diners_change,
    (SELECT avg(e.diners) FROM weeks e WHERE e.site_id = w.site_id AND w.week_start - e.week_start BETWEEN 0 AND 21)
        AS diners_4w_mean
FROM weeks w
