-- Default-keyword corpus over the latest-registered record of each DOI
-- (works without a DOI kept as they are).
WITH ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY doi
               ORDER BY created."timestamp" DESC NULLS LAST,
                        CAST(split_part(shard, '.', 1) AS BIGINT) ASC,
                        item ASC) AS rn
    FROM works_raw
    WHERE doi IS NOT NULL
), current AS (
    SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
    UNION ALL
    SELECT * FROM works_raw WHERE doi IS NULL
)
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
FROM current
WHERE type = 'journal-article'
  AND abstract IS NOT NULL
  AND author[1].family IS NOT NULL
  AND regexp_matches(abstract, 'adaptation', 'is')
  AND regexp_matches(abstract, 'mortality', 'is')
  AND regexp_matches(abstract, 'temperature', 'is')
