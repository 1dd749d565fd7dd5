-- uses: stored_facts as facts, labelled_views, content_mart
SELECT * FROM content_mart
