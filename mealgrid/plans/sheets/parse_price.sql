SELECT file_id, row_no, cells[3] AS price_text, price FROM {{sheet_rows}}
