-- Every data row of every sheet, with its cells parsed.
SELECT
    file_id,
    row_no,
    len(cells)::INTEGER AS cell_count,
    CASE WHEN regexp_matches(cells[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2}([\t-\r ]|$)') AND cells[1] NOT LIKE '0000%'
        THEN TRY_CAST(left(cells[1], 10) AS DATE) END AS menu_date,
    cells[2] AS name,
    CASE WHEN regexp_full_match(cells[3], '[+-]?[0-9]+') THEN TRY_CAST(cells[3] AS SMALLINT) END AS price,
    CASE WHEN regexp_full_match(cells[4], '[1-7]') THEN TRY_CAST(cells[4] AS INTEGER) END AS weekday,
    CASE cells[5] WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS is_holiday,
    CASE cells[6] WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS create_due,
    CASE cells[7] WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS update_this_week,
    CASE cells[8] WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS update_next_week,
    CASE cells[9] WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS notice_check_lunch,
    CASE cells[10] WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS report_next_week,
    cells
FROM menu_sheets
WHERE row_no > 1
