WITH observed AS (
    SELECT course_id, (finished_on < '2025-09-01') IS TRUE AS finished,
           greatest(if(finished, finished_on, DATE '2025-08-31') - enrolled_on, 0) AS days
    FROM ($enrollment_milestones)
    WHERE enrolled_on < '2025-09-01'
), steps AS (
    SELECT course_id, days, count(*) AS learners, count(*) FILTER (finished) AS finishers,
           (SELECT count(*) FROM observed a WHERE a.course_id = o.course_id AND a.days >= o.days) AS studying
    FROM observed o
    GROUP BY course_id, days
)
SELECT course_id, sum(learners)::BIGINT AS learners,
       1 - product(if(days <= 7, 1 - finishers / studying, 1)) AS finished_7d,
       1 - product(if(days <= 30, 1 - finishers / studying, 1)) AS finished_30d,
       1 - product(if(days <= 90, 1 - finishers / studying, 1)) AS finished_90d
FROM steps
GROUP BY course_id
