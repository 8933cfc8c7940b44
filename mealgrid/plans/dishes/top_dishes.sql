SELECT site_id, month, row_number() OVER (site_month ORDER BY portions DESC, dish)::INTEGER AS position,
    dish, portions, portions / sum(portions) OVER site_month AS share
FROM (
    SELECT site_id, strftime(week_start + weekday - 1, '%Y%m') AS month, dish, count(*) AS portions
    FROM {{order_lines}} GROUP BY ALL
)
WINDOW site_month AS (PARTITION BY site_id, month)
QUALIFY position <= 3
