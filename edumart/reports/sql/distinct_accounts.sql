SELECT *, count(*) AS copies FROM users GROUP BY ALL
