SELECT file_id, row_no, cells[1] AS date_text, menu_date FROM {{sheet_rows}}
