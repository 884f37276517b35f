dim_user AS ($dim_user),
dim_course AS ($dim_course),
dim_lesson AS ($dim_lesson),
fact_enrollments AS ($fact_enrollments)
