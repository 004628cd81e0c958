-- uses: runs
SELECT * FROM runs WHERE active_end > active_start
