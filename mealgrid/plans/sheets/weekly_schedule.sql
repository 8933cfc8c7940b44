SELECT *, (target_weekday - isodow(due_date))::INTEGER AS days_early
FROM (
    SELECT file_id, week_start, target_weekday,
        max(menu_date) FILTER (weekday <= target_weekday AND menu_date NOT IN (SELECT holiday_date FROM holidays))
            AS due_date
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS target_weekday FROM {{week_parts}})
    GROUP BY file_id, week_start, target_weekday
)
