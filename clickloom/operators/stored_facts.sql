-- The fact as earlier runs left it.
SELECT * FROM event_facts
