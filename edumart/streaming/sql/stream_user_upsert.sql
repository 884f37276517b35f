$dim_user_upsert
