-- Reads `filled`: per table, its column names and how many rows have a value in each.
SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS ordinal,
       row_count, row_count - unnest(counts) AS null_count
FROM filled
