WITH documents AS (
    SELECT site_id, file_id, DATE '2023-04-26' AS seen_on
    FROM menu_files
    WHERE folder = 'pdf' AND contains(file_name, '.pdf') AND seen_on - created_at::DATE BETWEEN 0 AND 7
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY created_at DESC, file_id) = 1
)
SELECT * FROM {{menus_of_documents}}
