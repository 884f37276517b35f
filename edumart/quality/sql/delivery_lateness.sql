SELECT if(viewed_at IS NULL, NULL,
          greatest((SELECT max(viewed_at)::DATE FROM lesson_views) - viewed_at::DATE, 0))::INTEGER
           AS days_late,
       count(*) FILTER (NOT is_new) AS delivered_rows, count(*) FILTER (is_new) AS new_views
FROM (
    SELECT viewed_at, false AS is_new FROM lesson_views_next
    UNION ALL
    SELECT viewed_at, true FROM (FROM lesson_views_next EXCEPT FROM lesson_views)
)
GROUP BY 1
