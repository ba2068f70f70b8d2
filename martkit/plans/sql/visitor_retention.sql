-- Visitors of each first week who are active in each week from then on.
WITH w AS (SELECT DISTINCT user_id, date_trunc('week', to_timestamp(epoch_s))::DATE AS week FROM web_events),
f AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM w),
s AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no, cohort_size, count(*) AS visitors
FROM f JOIN s USING (cohort_week) GROUP BY ALL
