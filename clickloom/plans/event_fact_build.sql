-- uses: flat_rows as input, dated_rows as delivered, merged_events, attributed_events, fact_rows
SELECT * FROM fact_rows
