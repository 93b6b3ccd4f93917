-- Journal articles whose first title matches the climate-adaptation pattern.
SELECT title[1] AS title, type, url, CAST(published.date_parts[1][1] AS INTEGER) AS year
FROM works_raw
WHERE type = 'journal-article'
  AND regexp_matches(title[1], 'climate adaptation|adaptation to climate change')
ORDER BY year ASC NULLS LAST
