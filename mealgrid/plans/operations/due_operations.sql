WITH visible AS (
    SELECT site_id, file_id, created_at, created_at::DATE + unnest(range(46))::INTEGER AS menu_date
    FROM menu_files WHERE folder = 'sheet'
),
used AS (
    FROM visible QUALIFY row_number() OVER (PARTITION BY site_id, menu_date ORDER BY created_at DESC, file_id) <= 2
),
kept AS (
    FROM {{site_rows}} SEMI JOIN used USING (file_id, menu_date)
    QUALIFY row_number() OVER (PARTITION BY site_id, menu_date, name ORDER BY created_at, file_id, row_no DESC) = 1
),
flags AS (
    SELECT site_id, menu_date AS run_date, unnest(cells[6:10]) AS cell,
        unnest(['create', 'update_this_week', 'update_next_week', 'notice_check_lunch', 'report_next_week'])
            AS operation
    FROM kept
)
SELECT DISTINCT site_id, run_date, operation FROM flags WHERE cell = 'TRUE'
