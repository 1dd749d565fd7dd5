-- The rows of `input` that are not quarantined.
SELECT * FROM input WHERE event_day IS NOT NULL
