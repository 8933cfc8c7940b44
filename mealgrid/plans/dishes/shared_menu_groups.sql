WITH RECURSIVE menus AS (
    SELECT site_id, menu_date, list(DISTINCT name ORDER BY name) AS dishes
    FROM day_tabs WHERE name <> '' GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT DISTINCT a.site_id AS site_id, b.site_id AS neighbour
    FROM menus a JOIN menus b USING (menu_date, dishes)
    WHERE len(dishes) >= 5
),
reached (origin, site_id) AS (
    SELECT DISTINCT site_id, site_id FROM day_tabs
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (site_id)
)
SELECT origin AS site_id, min(reached.site_id) AS group_id, count(*) AS group_size FROM reached GROUP BY origin
