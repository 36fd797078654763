SELECT run_id, started_at,
    'sales/year=' || coalesce(p_year, strftime(started_at AT TIME ZONE 'UTC', '%Y'))
    || '/month=' || coalesce(p_month, strftime(started_at AT TIME ZONE 'UTC', '%m'))
    || '/' || coalesce(p_source_file, 'orders.csv') AS raw_path
FROM load_runs
