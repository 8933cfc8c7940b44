SELECT site_id, user_name, month, count(*) AS portions, count(*) - count(price) AS unpriced_portions,
    coalesce(sum(price), 0)::BIGINT AS amount, count(DISTINCT menu_date) AS days
FROM {{priced_lines}}
GROUP BY site_id, user_name, month
