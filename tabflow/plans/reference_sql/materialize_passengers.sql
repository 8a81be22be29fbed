-- The stored snapshot holds the table's rows.
SELECT * FROM passengers
