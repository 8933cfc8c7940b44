SELECT site_id, DATE '2023-04-27' AS run_date, channel,
    '[{"type":"header","text":{"type":"plain_text","text":"来週のお弁当のチェックをお願いします:white_check_mark:"}}'
    || CASE WHEN app_url IS NULL THEN ''
        ELSE ',{"type":"section","text":{"type":"mrkdwn","text":' || to_json(':iphone: ' || app_url) || '}}' END
    || ']' AS payload
FROM sites
WHERE channel IS NOT NULL
    AND site_id IN (SELECT site_id FROM {{current_menu}} WHERE menu_date = '2023-04-27' AND notice_check_lunch)
