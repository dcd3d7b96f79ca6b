-- uses: wide_store_cells
SELECT * FROM wide_runs WHERE id IN (SELECT run_id FROM wide_store_cells)
