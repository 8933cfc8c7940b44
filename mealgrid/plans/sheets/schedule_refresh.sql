SELECT * FROM (
    SELECT file_id, row_no,
        unnest([
            'is_holiday', 'create', 'update_this_week', 'update_next_week', 'notice_check_lunch', 'report_next_week'
        ]) AS flag,
        menu_date,
        unnest(cells[5:10]) AS stored_text,
        unnest([
            c.is_holiday, c.create_due, c.update_this_week, c.update_next_week, c.notice_check_lunch,
            c.report_next_week
        ]) AS expected
    FROM {{sheet_rows}} JOIN {{sheet_calendar}} c USING (file_id, menu_date)
)
WHERE stored_text IS DISTINCT FROM upper(expected::VARCHAR)
