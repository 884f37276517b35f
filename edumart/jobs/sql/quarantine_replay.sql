WITH accounts AS (
    SELECT if(regexp_full_match(trim(user_id, ' '), $integer_shape), try_cast(user_id AS BIGINT), NULL) AS id,
           if(regexp_full_match(trim(age, ' '), $integer_shape), try_cast(age AS INTEGER), NULL) AS years,
           (id IS NULL AND user_id IS NOT NULL) OR (years IS NULL AND age IS NOT NULL) AS bad_number,
           trim(registration_date, ' ') AS t,
           if(regexp_full_match(t, $time_shape), try_cast(t[:10] AS DATE), NULL) AS iso,
           if(regexp_full_match(t, '\d\d\.\d\d\.\d{4}') AND t[7:10] <> '0000',
              try_strptime(t, '%d.%m.%Y')::DATE, iso) AS day
    FROM users_text
), views AS (
    SELECT lesson_id, course_id,
           if(regexp_full_match(trim(user_id, ' '), $integer_shape), try_cast(user_id AS BIGINT), NULL) AS id,
           id IS NULL AND user_id IS NOT NULL AS bad_number,
           trim(viewed_at, ' ') AS t,
           $view_time_from_text AS iso,
           if(regexp_full_match(t, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d') AND t[7:10] <> '0000',
              try_strptime(t, '%d/%m/%Y %H:%M'), iso) AS instant
    FROM lesson_views_text JOIN lessons USING (lesson_id)
)
SELECT 'users_text' AS source_table, id AS user_id, day AS registration_date, NULL::BIGINT AS lesson_id,
       NULL::BIGINT AS course_id, NULL::TIMESTAMP AS viewed_at,
       if(bad_number OR day IS NULL, 'quarantined', 'recovered') AS status
FROM accounts WHERE bad_number OR (iso IS NULL AND t IS NOT NULL)
UNION ALL
SELECT 'lesson_views_text', id, NULL, lesson_id, course_id, instant,
       if(bad_number OR instant IS NULL, 'quarantined', 'recovered')
FROM views WHERE bad_number OR (iso IS NULL AND t IS NOT NULL)
