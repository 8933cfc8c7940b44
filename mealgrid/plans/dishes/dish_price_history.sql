WITH days AS (
    SELECT site_id, name, menu_date, min(price) AS price
    FROM day_tabs WHERE name <> '' AND price IS NOT NULL GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, name ORDER BY menu_date)
        - row_number() OVER (PARTITION BY site_id, name, price ORDER BY menu_date) AS run
    FROM days
),
spells AS (
    SELECT site_id, name, price, run, min(menu_date) AS valid_from, count(*) AS days_offered FROM runs GROUP BY ALL
)
SELECT site_id, name, valid_from, lead(valid_from) OVER dish AS valid_to,
    price, lag(price) OVER dish AS previous_price, days_offered
FROM spells
WINDOW dish AS (PARTITION BY site_id, name ORDER BY valid_from)
