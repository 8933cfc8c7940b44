SELECT site_id, dish AS name, count(*) AS times_offered, count(*) FILTER (d.portions = 0) AS times_unordered,
    sum(d.portions)::BIGINT AS portions, sum(d.portions) / nullif(sum(tab_portions), 0) AS take_rate
FROM (
    SELECT *, sum(portions) OVER (PARTITION BY site_id, week_start, weekday) AS tab_portions FROM {{offer_demand}}
) d
GROUP BY site_id, dish
