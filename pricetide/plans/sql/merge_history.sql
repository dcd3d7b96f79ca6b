-- uses: wide_file_rows, append_day
SELECT * FROM wide_file_rows
UNION ALL BY NAME
SELECT * FROM append_day ANTI JOIN wide_file_rows USING (fecha)
