-- uses: visitor_pace
SELECT * FROM visitor_pace
