SELECT user_id, min(registration_date) AS registered_on,
       date_trunc('month', min(registration_date))::DATE AS cohort_month
FROM users
WHERE user_id IS NOT NULL AND registration_date IS NOT NULL
GROUP BY user_id
