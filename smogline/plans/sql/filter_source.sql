-- Landed rows of exactly the source air_current.
SELECT * FROM landed WHERE source = 'air_current'
