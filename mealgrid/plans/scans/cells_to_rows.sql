SELECT file_id, week_no, day_no, slot, name, price_text FROM {{extract_menu}}
