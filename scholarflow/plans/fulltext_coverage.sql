-- Per year: distinct corpus papers, those with a stored full text, and the rest.
WITH corpus AS (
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
),
pdf AS (
    SELECT path, regexp_extract(path, '([^/]*)\.pdf$', 1) AS stem, length
    FROM fulltext_files
    WHERE suffix(path, '.pdf')
),
stored AS (
    SELECT DISTINCT stem AS uuid FROM pdf WHERE length > 0
),
papers AS (SELECT DISTINCT year, uuid FROM corpus WHERE uuid IS NOT NULL)
SELECT year, count(*) AS papers,
       count(*) FILTER (WHERE uuid IN (SELECT uuid FROM stored)) AS with_fulltext,
       count(*) FILTER (WHERE uuid NOT IN (SELECT uuid FROM stored)) AS missing
FROM papers
GROUP BY year
