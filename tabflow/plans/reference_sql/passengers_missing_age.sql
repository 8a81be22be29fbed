-- Rows whose age is missing.
SELECT * FROM passengers WHERE age IS NULL
