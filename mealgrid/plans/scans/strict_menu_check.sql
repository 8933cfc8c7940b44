SELECT *, heading_ok AND open_days > 0 AND bad_prices = 0 AS accepted
FROM (
    SELECT file_id, (count(slot) // 5)::INTEGER AS open_days, (count(slot) - count(price))::INTEGER AS bad_prices,
        start_date IS NOT NULL AS heading_ok
    FROM {{header_dates}} LEFT JOIN {{extract_menu}} USING (file_id)
    GROUP BY file_id, start_date
)
