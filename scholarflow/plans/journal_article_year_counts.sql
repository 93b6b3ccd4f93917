-- Journal articles per publication year (null year its own group), repeats counted.
SELECT CAST(published.date_parts[1][1] AS INTEGER) AS year, count(*) AS works
FROM works_raw
WHERE type = 'journal-article'
GROUP BY 1
