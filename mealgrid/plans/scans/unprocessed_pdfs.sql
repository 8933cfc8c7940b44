SELECT * FROM (
    SELECT p.file_id, p.site_id, p.created_at,
        p.file_id IN (SELECT file_id FROM ocr_words UNION SELECT file_id FROM ocr_docs WHERE body IS NOT NULL)
            AS has_ocr,
        s.file_id AS next_sheet_id,
        (s.created_at::DATE - p.created_at::DATE)::INTEGER AS wait_days
    FROM menu_files p
    LEFT JOIN menu_files s ON s.folder = 'sheet' AND s.site_id = p.site_id AND s.created_at >= p.created_at
    WHERE p.folder = 'pdf' AND contains(lower(p.file_name), '.pdf')
    QUALIFY row_number() OVER (PARTITION BY p.file_id ORDER BY s.created_at, s.file_id) = 1
)
WHERE NOT has_ocr OR next_sheet_id IS NULL OR wait_days > 7
