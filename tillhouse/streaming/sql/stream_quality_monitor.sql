SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_date, count(*) AS total_records,
    count(*) FILTER (invalid_quantity) AS invalid_quantity,
    count(*) FILTER (invalid_unit_price) AS invalid_unit_price,
    count(*) FILTER (invalid_date) AS invalid_date,
    count(*) FILTER (invalid_region) AS invalid_region,
    count(*) FILTER (unknown_product) AS unknown_product,
    count(*) FILTER (invalid_quantity OR invalid_unit_price OR invalid_date OR invalid_region
                     OR unknown_product) AS faulty_records,
    10 * faulty_records > total_records AS alert
FROM checked_records GROUP BY ingest_date
