SELECT DISTINCT file_id, week_no, day_no, menu_date,
    (date_trunc('week', menu_date)::DATE - created_at::DATE)::INTEGER AS lead_days
FROM {{extract_menu}} LEFT JOIN menu_files USING (file_id)
