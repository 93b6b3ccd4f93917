-- Climate-adaptation journal articles with venue, DOI, URL and first family name.
SELECT title[1] AS title, container_title[1] AS container_title, doi, url,
       author[1].family AS family_1, CAST(published.date_parts[1][1] AS INTEGER) AS year
FROM works_raw
WHERE type = 'journal-article'
  AND regexp_matches(title[1], 'climate adaptation|adaptation to climate change')
ORDER BY url ASC NULLS LAST
