WITH RECURSIVE demand AS MATERIALIZED {{offer_demand}},
fitted (step, dish, picks, strength) AS (
    SELECT 0, dish, sum(portions)::BIGINT, 1::DOUBLE FROM demand GROUP BY dish
    UNION ALL
    SELECT step + 1, dish, picks, (1 + picks) / (1 + sum(tab_load))
    FROM (
        SELECT step, dish, picks, sum(portions) OVER tab / sum(strength) OVER tab AS tab_load
        FROM fitted JOIN demand USING (dish)
        WHERE step < 10
        WINDOW tab AS (PARTITION BY site_id, week_start, weekday)
    )
    GROUP BY step, dish, picks
)
SELECT dish AS name, picks, strength FROM fitted WHERE step = 10
