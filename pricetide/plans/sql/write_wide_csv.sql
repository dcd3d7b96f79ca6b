-- uses: append_day
SELECT * FROM append_day
