SELECT site_id, week_start, weekday, dish, count(DISTINCT form_id) AS portions
FROM {{order_lines}} SEMI JOIN {{latest_forms_upsert}} USING (form_id)
GROUP BY ALL
