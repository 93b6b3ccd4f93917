-- Journal articles per first author (family, given): rows and distinct DOIs.
SELECT author[1].family AS family, author[1].given AS given,
       count(*) AS papers, count(DISTINCT doi) AS distinct_dois
FROM works_raw
WHERE type = 'journal-article' AND author[1].family IS NOT NULL
GROUP BY 1, 2
