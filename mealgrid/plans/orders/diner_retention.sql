WITH active AS (SELECT DISTINCT site_id, user_name, week_start FROM {{order_lines}} WHERE user_name <> ''),
people AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT site_id, user_name, min(week_start) AS cohort_week FROM active GROUP BY ALL)
)
SELECT cohort_week, week_start, cohort_size, count(*) AS active_diners, count(*) / cohort_size AS retention
FROM people JOIN active USING (site_id, user_name)
GROUP BY cohort_week, week_start, cohort_size
