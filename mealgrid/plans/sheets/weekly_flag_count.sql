SELECT *, CASE flagged_days WHEN 0 THEN 'never' WHEN 1 THEN 'once' ELSE 'repeated' END AS verdict
FROM (
    SELECT file_id, date_trunc('week', menu_date)::DATE AS week_start, operation,
        count(DISTINCT menu_date)::INTEGER AS listed_days,
        (count(DISTINCT menu_date) FILTER (cell = 'TRUE'))::INTEGER AS flagged_days
    FROM (
        SELECT file_id, menu_date, unnest(cells[7:10]) AS cell,
            unnest(['update_this_week', 'update_next_week', 'notice_check_lunch', 'report_next_week']) AS operation
        FROM {{sheet_rows}} WHERE menu_date IS NOT NULL
    )
    GROUP BY file_id, week_start, operation
)
