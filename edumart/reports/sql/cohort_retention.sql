SELECT cohort_month, date_diff('month', cohort_month, day)::INTEGER AS month_number, cohort_users,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_users AS retention
FROM (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_users FROM ($registrations))
JOIN ($active_days) USING (user_id)
WHERE day >= cohort_month
GROUP BY cohort_month, month_number, cohort_users
