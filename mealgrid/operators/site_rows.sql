-- The dated rows of the catalogued sheets, with their site and age.
SELECT r.*, f.site_id, f.created_at
FROM {{sheet_rows}} r JOIN menu_files f USING (file_id)
WHERE menu_date IS NOT NULL
