SELECT file_id, site_id, folder, file_name, created_at,
    row_number() OVER (PARTITION BY site_id, folder ORDER BY created_at DESC, file_id)::INTEGER AS recency,
    recency <= CASE folder WHEN 'pdf' THEN 1 ELSE 2 END AS is_used
FROM menu_files
WHERE (folder = 'pdf' AND contains(file_name, '.pdf') AND DATE '2023-04-27' - created_at::DATE BETWEEN 0 AND 7)
    OR (folder = 'sheet' AND DATE '2023-04-27' - created_at::DATE BETWEEN 0 AND 45)
