WITH listed AS (SELECT DISTINCT site_id, menu_date FROM {{site_rows}}),
spans AS (
    SELECT site_id, unnest(generate_series(min(menu_date), max(menu_date), INTERVAL 1 DAY))::DATE AS menu_date
    FROM listed GROUP BY site_id
),
working AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY menu_date) AS day_no
    FROM spans
    WHERE isodow(menu_date) <= 5 AND menu_date NOT IN (SELECT holiday_date FROM holidays)
),
missed AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY site_id ORDER BY menu_date) AS gap
    FROM working ANTI JOIN listed USING (site_id, menu_date)
)
SELECT site_id, min(menu_date) AS first_day, max(menu_date) AS last_day, count(*)::INTEGER AS working_days
FROM missed
GROUP BY site_id, gap
