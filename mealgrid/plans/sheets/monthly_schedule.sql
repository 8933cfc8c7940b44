SELECT file_id, period, max(menu_date) FILTER (create_due) AS create_date FROM {{sheet_calendar}} GROUP BY ALL
