-- Readings that have a chamber and a time, with their place in the chamber's order.
SELECT *, row_number() OVER (
    PARTITION BY chamber_id ORDER BY reading_time, chamber_status NULLS FIRST) AS place
FROM readings
WHERE chamber_id IS NOT NULL AND reading_time IS NOT NULL
