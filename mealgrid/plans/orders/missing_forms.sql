WITH regulars AS (
    SELECT w.site_id, w.week_start, f.user_name, max(f.week_start) AS last_opt_in_week
    FROM (SELECT DISTINCT site_id, week_start FROM order_forms) w
    JOIN order_forms f ON f.site_id = w.site_id AND w.week_start - f.week_start BETWEEN 1 AND 28
    WHERE f.opt_in = 'あり' AND f.user_name <> ''
    GROUP BY ALL
)
SELECT site_id, week_start, user_name, last_opt_in_week, count(form_id) > 0 AS answered_late
FROM regulars LEFT JOIN order_forms USING (site_id, week_start, user_name)
GROUP BY site_id, week_start, user_name, last_opt_in_week
HAVING count(*) FILTER (saved_at < week_start - 3) = 0
