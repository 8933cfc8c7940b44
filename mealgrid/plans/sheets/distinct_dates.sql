SELECT DISTINCT file_id, menu_date FROM {{typed_menu}}
