SELECT id AS user_id, name, years AS age, email, day AS registration_date,
       if(bad = '', 'loaded', 'quarantined') AS status, nullif(bad, '') AS bad_columns
FROM (
    SELECT name, email,
           if(regexp_full_match(trim(user_id, ' '), $integer_shape), try_cast(user_id AS BIGINT), NULL) AS id,
           if(regexp_full_match(trim(age, ' '), $integer_shape), try_cast(age AS INTEGER), NULL) AS years,
           if(regexp_full_match(trim(registration_date, ' '), $time_shape),
              try_cast(trim(registration_date, ' ')[:10] AS DATE), NULL) AS day,
           concat_ws(',', if(id IS NULL AND user_id IS NOT NULL, 'user_id', NULL),
                          if(years IS NULL AND age IS NOT NULL, 'age', NULL),
                          if(day IS NULL AND registration_date IS NOT NULL, 'registration_date', NULL)) AS bad
    FROM users_text
)
