SELECT column_name, null_count, sum(null_count) OVER ()::BIGINT AS total_null_cells
FROM feed_column_profile
