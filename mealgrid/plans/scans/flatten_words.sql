WITH pages AS (
    SELECT file_id, site_id, generate_subscripts(pages, 1)::INTEGER AS page, unnest(pages).blocks AS blocks
    FROM (SELECT *, flatten([r.fullTextAnnotation.pages FOR r IN responses]) AS pages FROM {{parsed_documents}})
),
nested AS (
    SELECT file_id, site_id, page, generate_subscripts(on_page, 1) AS place, unnest(on_page) AS word
    FROM (SELECT *, flatten([p.words FOR p IN flatten([b.paragraphs FOR b IN blocks])]) AS on_page FROM pages)
)
SELECT file_id, site_id, page,
    (row_number() OVER (PARTITION BY file_id ORDER BY page, place) - 1)::INTEGER AS word_seq,
    coalesce(array_to_string([s.text FOR s IN word.symbols], ''), '') AS text,
    list_min([coalesce(v.x, 0) FOR v IN word.boundingBox.normalizedVertices]) AS left_bottom_x,
    list_max([coalesce(v.y, 0) FOR v IN word.boundingBox.normalizedVertices]) AS left_bottom_y,
    left_bottom_y - list_min([coalesce(v.y, 0) FOR v IN word.boundingBox.normalizedVertices]) AS box_height,
    floor(box_height)::INTEGER AS height
FROM nested
