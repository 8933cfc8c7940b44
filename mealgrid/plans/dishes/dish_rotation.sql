SELECT site_id, name, count(*) AS days_offered, min(menu_date) AS first_offered, max(menu_date) AS last_offered,
    min(gap) AS shortest_gap, median(gap::DOUBLE) AS median_gap, max(gap) AS longest_gap
FROM (
    SELECT *, (menu_date - lag(menu_date) OVER (PARTITION BY site_id, name ORDER BY menu_date))::INTEGER AS gap
    FROM (SELECT DISTINCT site_id, name, menu_date FROM day_tabs WHERE name <> '')
)
GROUP BY ALL
