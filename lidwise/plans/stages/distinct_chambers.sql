-- uses: closures
SELECT DISTINCT chamber_id FROM closures
