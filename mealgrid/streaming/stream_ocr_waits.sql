SELECT DISTINCT file_id, f.site_id, created_at,
    floor((epoch_us(finished_at) - epoch_us(created_at)) / 1e6)::BIGINT AS wait_seconds,
    wait_seconds > 420 AS timed_out
FROM menu_files f JOIN ocr_docs USING (file_id)
WHERE folder = 'pdf'
