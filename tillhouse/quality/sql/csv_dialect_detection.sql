SELECT file_path, separator, positions, count(slashed) AS slashed_dates,
    CASE WHEN bool_or(day_first > month_first) AND bool_or(month_first > day_first) THEN 'MIXED'
         WHEN bool_or(day_first > month_first) THEN 'DAY_FIRST'
         WHEN bool_or(month_first > day_first) THEN 'MONTH_FIRST' END AS date_order
FROM (
    SELECT *,
        if(NOT is_header AND written[2] ~ '^ *\d\d/\d\d/\d{4} *$', written[2], NULL) AS slashed,
        try_strptime(slashed, '%d/%m/%Y') IS NOT NULL AS day_first,
        try_strptime(slashed, '%m/%d/%Y') IS NOT NULL AS month_first
    FROM csv_layouts)
GROUP BY file_path, separator, positions
