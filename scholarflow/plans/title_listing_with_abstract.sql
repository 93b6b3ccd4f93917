-- Climate-adaptation journal articles that have an abstract, with the raw abstract.
SELECT title[1] AS title, type, url, abstract, CAST(published.date_parts[1][1] AS INTEGER) AS year
FROM works_raw
WHERE type = 'journal-article' AND abstract IS NOT NULL
  AND regexp_matches(title[1], 'climate adaptation|adaptation to climate change')
ORDER BY year ASC NULLS LAST
