SELECT file_id, site_id, folder, file_name, created_at, recency AS position FROM {{recent_files}} WHERE is_used
