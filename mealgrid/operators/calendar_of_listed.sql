-- The operation calendar for the enclosing query's "listed" (file_id, menu_date).
WITH days AS (
    SELECT file_id, menu_date, isodow(menu_date)::INTEGER AS weekday, date_trunc('week', menu_date) AS monday,
        menu_date IN (SELECT holiday_date FROM holidays) AS is_holiday
    FROM listed
)
SELECT
    file_id, menu_date, weekday, is_holiday,
    strftime(min(menu_date) OVER (PARTITION BY file_id) + 7, '%Y%m') AS period,
    weekday = 3 AND monday = max(monday) OVER (PARTITION BY file_id) AS create_due,
    weekday = 1 AND NOT is_holiday AS update_this_week,
    is_ordering_day AS update_next_week,
    is_ordering_day AS notice_check_lunch,
    is_ordering_day AS report_next_week
FROM (
    SELECT *, weekday <= 4 AND NOT is_holiday AND NOT EXISTS (
        FROM days later
        WHERE later.file_id = d.file_id AND later.monday = d.monday
            AND later.weekday > d.weekday AND later.weekday <= 4 AND NOT later.is_holiday
    ) AS is_ordering_day
    FROM days d
)
