-- uses: export_rows as input, dated_rows as delivered, merged_events, attributed_events, fact_rows as facts, main_mart
SELECT * FROM main_mart
