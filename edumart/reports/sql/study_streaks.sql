WITH runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INTEGER AS run
    FROM ($active_days)
), streaks AS (
    SELECT user_id, count(*) AS days, min(day) AS first_day FROM runs GROUP BY user_id, run
)
SELECT user_id, sum(days)::BIGINT AS active_days, count(*) AS streak_count, max(days) AS longest_days,
       first(first_day ORDER BY days DESC, first_day) AS longest_start
FROM streaks
GROUP BY user_id
