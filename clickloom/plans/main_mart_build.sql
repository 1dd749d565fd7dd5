-- uses: stored_facts as facts, main_mart
SELECT * FROM main_mart
