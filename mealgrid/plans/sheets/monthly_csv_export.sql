WITH latest AS (
    SELECT site_id, period, file_id
    FROM {{period_key}} JOIN menu_files USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY site_id, period ORDER BY created_at DESC, file_id) = 1
)
SELECT site_id, period, row_number() OVER (PARTITION BY file_id ORDER BY menu_date, row_no)::INTEGER AS position,
    file_id, menu_date, coalesce(name, '') AS name, price
FROM latest JOIN {{typed_menu}} USING (file_id)
