SELECT registration_date AS delivered, count(*) AS row_count,
       if(regexp_full_match(trim(registration_date, ' '), $time_shape),
          try_cast(trim(registration_date, ' ')[:10] AS DATE), NULL) AS loaded
FROM users_text GROUP BY registration_date
