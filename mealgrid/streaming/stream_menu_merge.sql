SELECT * FROM {{dedup_menu}}
