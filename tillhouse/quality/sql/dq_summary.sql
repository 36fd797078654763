SELECT * EXCLUDE (failed), 9 - len(failed)::INT AS checks_passed, len(failed)::INT AS checks_failed,
    if(failed = [], 'CLEAN - No issues detected',
       'ISSUES FOUND - ' || array_to_string(list_sort(failed), ', ')) AS status
FROM (
    SELECT *, (SELECT coalesce(list(DISTINCT check_name), []) FROM dq_issues) AS failed
    FROM quality_counts)
