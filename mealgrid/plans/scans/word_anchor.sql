SELECT * EXCLUDE (site_id, text) FROM {{flatten_words}}
