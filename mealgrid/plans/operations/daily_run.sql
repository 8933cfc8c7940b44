SELECT site_id, run_date, operation, coalesce(status, 'skipped') AS status
FROM (
    SELECT site_id, DATE '2023-04-27' AS run_date,
        unnest(['create', 'update_this_week', 'update_next_week', 'notice_check_lunch', 'report_next_week'])
            AS operation
    FROM sites
)
LEFT JOIN (SELECT *, 'ran' AS status FROM {{due_operations}}) USING (site_id, run_date, operation)
