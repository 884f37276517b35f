WITH active AS ($active_days)
SELECT view_date, count(DISTINCT user_id) FILTER (day = view_date) AS active_1d,
       count(DISTINCT user_id) FILTER (day > view_date - 7) AS active_7d,
       count(DISTINCT user_id) AS active_30d
FROM (SELECT DISTINCT day AS view_date FROM active)
JOIN active ON day BETWEEN view_date - 29 AND view_date
GROUP BY view_date
