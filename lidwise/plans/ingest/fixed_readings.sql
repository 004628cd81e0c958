WITH latest AS (
    SELECT * FROM reading_fixes
    QUALIFY row_number() OVER (
        PARTITION BY chamber_id, reading_time ORDER BY issued_at DESC, fix_id DESC) = 1
)
SELECT *, NULL::BIGINT AS fix_id FROM readings ANTI JOIN latest USING (chamber_id, reading_time)
UNION ALL
SELECT * EXCLUDE (fix_id, issued_at, is_delete), issued_at, fix_id FROM latest WHERE NOT is_delete
