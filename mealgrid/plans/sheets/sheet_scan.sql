SELECT * EXCLUDE (cells) FROM {{sheet_rows}}
