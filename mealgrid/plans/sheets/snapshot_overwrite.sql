SELECT site_id, menu_date, name, price FROM {{dedup_menu}}
