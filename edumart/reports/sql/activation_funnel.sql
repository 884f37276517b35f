WITH signed_up AS (
    SELECT *, (SELECT min(enrolled_at) FROM ($complete_enrollments) e
               WHERE e.user_id = r.user_id AND enrolled_at >= registered_on) AS signed_up_at
    FROM ($registrations) r
), begun AS (
    SELECT *, (SELECT min(viewed_at) FROM ($complete_views) v
               WHERE v.user_id = s.user_id AND viewed_at >= signed_up_at) AS started_at
    FROM signed_up s
), back AS (
    SELECT *, (SELECT min(viewed_at) FROM ($complete_views) v
               WHERE v.user_id = b.user_id AND viewed_at::DATE > started_at::DATE) AS returned_at
    FROM begun b
)
SELECT cohort_month, count(*) AS registered, count(signed_up_at) AS enrolled, count(started_at) AS started,
       count(returned_at) AS returned
FROM back
GROUP BY cohort_month
