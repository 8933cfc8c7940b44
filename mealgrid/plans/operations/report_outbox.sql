SELECT * FROM {{report_payloads}} WHERE channel IS NOT NULL
