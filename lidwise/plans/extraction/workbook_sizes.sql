-- uses: session_summary, chamber_totals
SELECT *, greatest(1, ceil(data_rows / 1048575))::BIGINT AS sheets
FROM (
    SELECT session_key AS workbook, 'session' AS kind, total_records AS data_rows FROM session_summary
    UNION ALL
    SELECT 'Chamber_' || chamber_id || '_all_sessions', 'chamber', total_records FROM chamber_totals
    UNION ALL
    SELECT 'session_summary', 'summary', count(*) FROM session_summary
)
