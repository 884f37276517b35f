SELECT age AS delivered, count(*) AS row_count,
       if(regexp_full_match(trim(age, ' '), $integer_shape), try_cast(age AS INTEGER), NULL) AS loaded
FROM users_text GROUP BY age
