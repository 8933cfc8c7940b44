SELECT * EXCLUDE (cells, cell_count) FROM {{sheet_rows}} WHERE menu_date IS NOT NULL
