-- Rows whose target is missing or not 0 or 1.
SELECT passenger_id, survived FROM passengers WHERE survived IS NULL OR survived NOT IN (0, 1)
