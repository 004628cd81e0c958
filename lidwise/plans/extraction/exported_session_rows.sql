-- uses: session_rows
-- Session rows after a trip through CSV, which does not tell NaN from null.
SELECT reading_time, chamber_id,
    nullif(COLUMNS('^(chamber_status|chamber_tc|ch4|co2|n2o|h2o_.*|ppfd|ps01)$'), 'NaN'::DOUBLE),
    session_number, active_start, active_end, duration_seconds, is_active, session_key
FROM session_rows
