SELECT site_id, month, len(prices) AS portions,
    prices[(portions + 9) // 10] AS p10, prices[(portions + 1) // 2] AS p50, prices[(9 * portions + 9) // 10] AS p90
FROM (
    SELECT site_id, month, list(price ORDER BY price) AS prices
    FROM {{priced_lines}} WHERE price IS NOT NULL GROUP BY ALL
)
