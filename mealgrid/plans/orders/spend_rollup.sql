SELECT ['site_month', 'site', 'month', 'total'][grouping(site_id, month) + 1] AS level, site_id, month,
    count(*) AS portions, sum(price)::BIGINT AS amount, count(DISTINCT person) AS diners
FROM (SELECT *, site_id || '/' || nullif(user_name, '') AS person FROM {{priced_lines}} WHERE price IS NOT NULL)
GROUP BY CUBE (site_id, month)
HAVING portions > 0
