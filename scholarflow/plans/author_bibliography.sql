-- Journal articles with an abstract whose first author is exactly Anan Anbavelo.
SELECT CAST(CAST('0x' || left(sha256(doi), 15) AS UBIGINT) AS BIGINT) AS id,
       doi, title[1] AS title,
       author[1].given || ' ' || author[1].family AS name,
       CAST(published.date_parts[1][1] AS INTEGER) AS year, type, link
FROM works_raw
WHERE type = 'journal-article' AND abstract IS NOT NULL
  AND author[1].given = 'Anan' AND author[1].family = 'Anbavelo'
