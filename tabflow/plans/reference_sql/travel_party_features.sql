-- Title, family size and travel party of every labelled row; the party's survivors come from build rows.
WITH build AS (
  SELECT ticket, passenger_id, survived FROM passengers
  WHERE survived IN (0, 1) AND CAST(('0x' || substr(md5('0:' || CAST(passenger_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 <= 60
), own AS (SELECT ticket, passenger_id, count(*) AS n, sum(survived) AS s FROM build GROUP BY ALL),
party AS (SELECT ticket, sum(n) AS n, sum(s) AS s FROM own GROUP BY ticket),
sizes AS (SELECT ticket, count(DISTINCT passenger_id) AS party_size FROM passengers WHERE ticket IS NOT NULL GROUP BY ticket)
SELECT p.passenger_id,
       CASE WHEN regexp_matches(name, '^[^,]*,[^.]*\.') THEN trim(regexp_extract(name, '^[^,]*,([^.]*)\.', 1), ' ') END AS title,
       sibsp + parch + 1 AS family_size, party_size,
       CASE WHEN party.n > coalesce(own.n, 0) THEN (party.s - coalesce(own.s, 0)) / (party.n - coalesce(own.n, 0)) END AS others_survived
FROM passengers p LEFT JOIN sizes USING (ticket) LEFT JOIN party USING (ticket)
LEFT JOIN own ON own.ticket = p.ticket AND own.passenger_id = p.passenger_id
