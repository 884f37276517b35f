SELECT id AS user_id, lesson_id, course_id, instant AS viewed_at, if(bad, 'quarantined', 'loaded') AS status
FROM (
    SELECT lesson_id, course_id,
           if(regexp_full_match(trim(user_id, ' '), $integer_shape), try_cast(user_id AS BIGINT), NULL) AS id,
           $view_time_from_text AS instant,
           (id IS NULL AND user_id IS NOT NULL) OR (instant IS NULL AND viewed_at IS NOT NULL) AS bad
    FROM lesson_views_text JOIN lessons USING (lesson_id)
)
