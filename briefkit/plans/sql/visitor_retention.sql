-- Visitors of each first week, by the number of weeks after it.
WITH firsts AS (
  SELECT user_pseudo_id, date_trunc('week', min(event_date))::DATE AS cohort_week
  FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id
), sizes AS (
  SELECT cohort_week, count(*) AS visitors FROM firsts GROUP BY cohort_week
)
SELECT cohort_week, ((date_trunc('week', event_date)::DATE - cohort_week) // 7)::INT AS weeks_after,
       count(DISTINCT user_pseudo_id) AS users, count(DISTINCT user_pseudo_id) / any_value(visitors) AS share
FROM web_events JOIN firsts USING (user_pseudo_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_after
