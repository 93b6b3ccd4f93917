-- Journal articles outside the default keyword corpus that have a stored full
-- text in which all three keywords occur.
WITH texts AS (
    SELECT regexp_extract(path, '([^/]*)\.pdf$', 1) AS uuid, count(*) AS files
    FROM fulltext_html
    WHERE suffix(path, '.pdf')
      AND regexp_matches(html, 'adaptation', 'is')
      AND regexp_matches(html, 'mortality', 'is')
      AND regexp_matches(html, 'temperature', 'is')
    GROUP BY 1
), selected AS (
    SELECT DISTINCT doi
    FROM works_raw
    WHERE type = 'journal-article'
      AND author[1].family IS NOT NULL
      AND regexp_matches(abstract, 'adaptation', 'is')
      AND regexp_matches(abstract, 'mortality', 'is')
      AND regexp_matches(abstract, 'temperature', 'is')
), articles AS (
    SELECT doi, left(sha256(doi), 10) AS uuid, count(abstract) > 0 AS has_abstract
    FROM works_raw
    WHERE doi IS NOT NULL
    GROUP BY doi
    HAVING count(*) FILTER (type = 'journal-article') > 0
)
SELECT a.doi, a.uuid, t.files, a.has_abstract
FROM articles a JOIN texts t ON a.uuid = t.uuid
WHERE NOT EXISTS (SELECT 1 FROM selected s WHERE s.doi = a.doi)
