SELECT site_id, week_start, channel,
    '[{"type":"header","text":{"type":"plain_text","text":"来週のお弁当は下記の通りです:point_down:"}}'
    || string_agg(
        ',{"type":"section","text":{"type":"mrkdwn","text":' || to_json(line) || '}}', '' ORDER BY menu_date, dish
    )
    || ']' AS payload
FROM {{report_lines}} LEFT JOIN sites USING (site_id)
GROUP BY site_id, week_start, channel
