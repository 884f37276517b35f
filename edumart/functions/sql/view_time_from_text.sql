if(regexp_full_match(trim(viewed_at, ' '), $time_shape),
   try_cast(regexp_extract(trim(viewed_at, ' '), '.{10}[ T0-9:.]*') AS TIMESTAMP), NULL)
