-- Each OCR document once, with its list of responses if the body is well-formed.
SELECT file_id, site_id, finished_at, deliveries, body,
    CASE WHEN json_valid(body) THEN coalesce(from_json(body, '{"responses": [{"fullTextAnnotation": {"pages": [
        {"blocks": [{"paragraphs": [{"words": [{
            "symbols": [{"text": "VARCHAR"}],
            "boundingBox": {"normalizedVertices": [{"x": "DOUBLE", "y": "DOUBLE"}]}
        }]}]}]}
    ]} }]}').responses, []) END AS responses
FROM (SELECT *, count(*) AS deliveries FROM ocr_docs GROUP BY ALL)
