WITH weeks AS (
    SELECT *, list(week_start) OVER (PARTITION BY user_id) AS own
    FROM (SELECT DISTINCT user_id, date_trunc('week', day)::DATE AS week_start FROM ($active_days))
)
SELECT week_start, count(*) FILTER (week_start = list_min(own)) AS new_users,
       count(*) FILTER (list_contains(own, week_start - 7)) AS retained_users,
       count(*) - new_users - retained_users AS returning_users,
       count(*) FILTER (NOT list_contains(own, week_start + 7)) AS lost_next_week
FROM weeks
GROUP BY week_start
