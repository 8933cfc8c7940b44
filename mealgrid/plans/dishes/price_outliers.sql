SELECT site_id, week_start, weekday, row_no, name, price, median(price::DOUBLE) OVER dish AS median_price
FROM day_tabs
WHERE name <> '' AND price IS NOT NULL
WINDOW dish AS (PARTITION BY name)
QUALIFY count(*) OVER dish >= 5 AND (price > 2 * median_price OR price < median_price / 2)
