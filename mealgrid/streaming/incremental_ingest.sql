WITH documents AS (SELECT DISTINCT site_id, file_id, finished_at::DATE AS seen_on FROM ocr_docs)
SELECT * FROM {{menus_of_documents}}
