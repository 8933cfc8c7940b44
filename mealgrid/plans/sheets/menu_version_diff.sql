WITH pairs AS (
    SELECT site_id, file_id, lag(file_id) OVER (PARTITION BY site_id ORDER BY created_at, file_id) AS previous_file_id
    FROM menu_files WHERE folder = 'sheet'
),
listed AS {{distinct_dates}},
days AS (
    SELECT p.*, menu_date FROM pairs p JOIN listed l ON l.file_id = p.file_id
    INTERSECT
    SELECT p.*, menu_date FROM pairs p JOIN listed l ON l.file_id = p.previous_file_id
),
dishes AS (
    FROM {{typed_menu}} WHERE name <> ''
    QUALIFY row_number() OVER (PARTITION BY file_id, menu_date, name ORDER BY row_no DESC) = 1
),
earlier AS (
    SELECT d.*, name, price AS old_price, true AS in_old
    FROM days d JOIN dishes x ON x.file_id = d.previous_file_id AND x.menu_date = d.menu_date
),
later AS (SELECT d.*, name, price AS new_price, true AS in_new FROM days d JOIN dishes USING (file_id, menu_date))
SELECT site_id, file_id, previous_file_id, menu_date, name,
    CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed' ELSE 'repriced' END AS change,
    old_price, new_price
FROM earlier FULL JOIN later USING (site_id, file_id, previous_file_id, menu_date, name)
WHERE in_old IS NULL OR in_new IS NULL OR old_price IS DISTINCT FROM new_price
