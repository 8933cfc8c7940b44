WITH checked AS (
    SELECT file_id, row_no, CASE WHEN cell_count = 0 THEN ['empty_row'] ELSE [
        CASE WHEN cell_count < 10 THEN 'short_row' END,
        CASE WHEN cell_count > 10 THEN 'extra_cells' END,
        CASE WHEN menu_date IS NULL THEN 'bad_date' END,
        CASE WHEN coalesce(name, '') = '' THEN 'no_name' END,
        CASE WHEN price IS NULL THEN 'bad_price' END,
        CASE WHEN coalesce(weekday, 0) <> isodow(menu_date) THEN 'wrong_weekday' END,
        CASE WHEN len([c FOR c IN cells[5:10] IF c IN ('TRUE', 'FALSE')]) < 6 THEN 'bad_flag' END,
        CASE WHEN menu_date IS NOT NULL AND name <> '' AND row_no < last_row THEN 'repeated_dish' END
    ] END AS faults
    FROM (SELECT *, max(row_no) OVER (PARTITION BY file_id, menu_date, name) AS last_row FROM {{sheet_rows}})
)
SELECT * FROM (SELECT file_id, row_no, unnest(faults) AS fault FROM checked) WHERE fault IS NOT NULL
UNION ALL
SELECT file_id, row_no, 'bad_header'
FROM menu_sheets
WHERE row_no = 1 AND cells IS DISTINCT FROM [
    'date', 'name', 'price', 'weekday', 'is_holiday',
    'create', 'update_this_week', 'update_next_week', 'notice_check_lunch', 'report_next_week'
]
