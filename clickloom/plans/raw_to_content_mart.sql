-- uses: export_rows as input, dated_rows as delivered, merged_events, attributed_events, fact_rows as facts, labelled_views, content_mart
SELECT * FROM content_mart
