-- Climate-adaptation journal articles per publication year.
SELECT CAST(published.date_parts[1][1] AS INTEGER) AS year, count(*) AS papers
FROM works_raw
WHERE type = 'journal-article'
  AND regexp_matches(title[1], 'climate adaptation|adaptation to climate change')
GROUP BY 1
