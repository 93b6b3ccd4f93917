-- Journal articles per (first venue, year): rows and distinct DOIs.
SELECT container_title[1] AS venue, CAST(published.date_parts[1][1] AS INTEGER) AS year,
       count(*) AS papers, count(DISTINCT doi) AS distinct_dois
FROM works_raw
WHERE type = 'journal-article' AND container_title[1] IS NOT NULL
GROUP BY 1, 2
