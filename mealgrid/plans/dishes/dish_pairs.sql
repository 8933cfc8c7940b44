WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY dish) AS holding
    FROM (SELECT DISTINCT form_id, dish FROM {{order_lines}})
)
SELECT a.dish AS dish_a, b.dish AS dish_b, count(*) AS baskets,
    count(*) * (SELECT count(DISTINCT form_id) FROM items) / (a.holding * b.holding) AS lift
FROM items a JOIN items b ON a.form_id = b.form_id AND a.dish < b.dish
GROUP BY a.dish, b.dish, a.holding, b.holding
HAVING baskets >= 5
