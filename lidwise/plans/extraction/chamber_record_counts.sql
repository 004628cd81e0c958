-- uses: all_pairs_summary, chamber_totals
SELECT chamber_id,
    coalesce(own.sessions, 0) AS own_sessions,
    coalesce(own.total_records, 0) AS own_records,
    count(*) AS all_pairs_sessions,
    sum(pairs.total_records)::BIGINT AS all_pairs_records
FROM all_pairs_summary AS pairs LEFT JOIN chamber_totals AS own USING (chamber_id)
GROUP BY ALL
