-- Papers that entered, left or changed in the keyword corpus by records
-- registered from 2024 on; each state takes the current record of every DOI.
WITH records AS (
    SELECT *,
           created."timestamp" IS NULL OR created."timestamp" < epoch_ms(TIMESTAMP '2024-01-01') AS early
    FROM works_raw
    WHERE doi IS NOT NULL
), ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY doi
               ORDER BY created."timestamp" DESC NULLS LAST, CAST(split_part(shard, '.', 1) AS BIGINT), item) AS place,
           row_number() OVER (
               PARTITION BY doi, early
               ORDER BY created."timestamp" DESC NULLS LAST, CAST(split_part(shard, '.', 1) AS BIGINT), item) AS early_place
    FROM records
), shaped AS (
    SELECT
        place, early, early_place,
        doi,
        left(sha256(doi), 10) AS uuid,
        title[1] AS title,
        author[1].family || ', ' || author[1].given AS first_author,
        CAST(published.date_parts[1][1] AS INTEGER) AS year,
        regexp_replace(
            replace(
                regexp_replace(regexp_replace(abstract, 'Abstract', '', 'g'), '<[^>]+>', '', 'g'),
                chr(10), ' '),
            '^\p{Zs}+|\p{Zs}+$', '', 'g') AS abstract
    FROM ranked
    WHERE type = 'journal-article'
      AND abstract IS NOT NULL
      AND author[1].family IS NOT NULL
      AND regexp_matches(abstract, 'adaptation', 'is')
      AND regexp_matches(abstract, 'mortality', 'is')
      AND regexp_matches(abstract, 'temperature', 'is')
), before AS (
    SELECT * FROM shaped WHERE early AND early_place = 1
), after AS (
    SELECT * FROM shaped WHERE place = 1
)
SELECT
    coalesce(n.doi, o.doi) AS doi,
    coalesce(n.uuid, o.uuid) AS uuid,
    CASE WHEN o.doi IS NULL THEN 'added' WHEN n.doi IS NULL THEN 'removed' ELSE 'changed' END AS change,
    CASE WHEN n.doi IS NULL THEN o.title ELSE n.title END AS title,
    CASE WHEN n.doi IS NULL THEN o.first_author ELSE n.first_author END AS first_author,
    CASE WHEN n.doi IS NULL THEN o.year ELSE n.year END AS year,
    CASE WHEN n.doi IS NULL THEN o.abstract ELSE n.abstract END AS abstract
FROM before o FULL JOIN after n ON o.doi = n.doi
WHERE o.doi IS NULL
   OR n.doi IS NULL
   OR (o.title, o.first_author, o.year, o.abstract) IS DISTINCT FROM (n.title, n.first_author, n.year, n.abstract)
