-- Keyword corpus with the default keywords: journal articles with an
-- abstract and a first-author family whose raw abstract matches adaptation,
-- mortality and temperature (case-insensitive, '.' matching line breaks).
SELECT
    left(sha256(doi), 10) AS uuid,
    doi,
    title[1] AS title,
    author[1].family || ', ' || author[1].given AS first_author,
    CAST(published.date_parts[1][1] AS INTEGER) AS year,
    regexp_replace(
        replace(
            regexp_replace(regexp_replace(abstract, 'Abstract', '', 'g'), '<[^>]+>', '', 'g'),
            chr(10), ' '),
        '^\p{Zs}+|\p{Zs}+$', '', 'g') AS abstract
FROM works_raw
WHERE type = 'journal-article'
  AND abstract IS NOT NULL
  AND author[1].family IS NOT NULL
  AND regexp_matches(abstract, 'adaptation', 'is')
  AND regexp_matches(abstract, 'mortality', 'is')
  AND regexp_matches(abstract, 'temperature', 'is')
