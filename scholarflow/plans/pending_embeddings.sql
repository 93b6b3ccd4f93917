-- Corpus papers with an abstract that have no valid stored vector, with their row counts.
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
valid AS (
    SELECT id, embeddings FROM paper_vectors
    WHERE embeddings IS NOT NULL AND len(embeddings) = 32
      AND list_bool_and(list_transform(embeddings, lambda x: isfinite(x)))
      AND list_dot_product(CAST(embeddings AS DOUBLE[]), CAST(embeddings AS DOUBLE[])) > 0
)
SELECT uuid, count(*) AS papers
FROM corpus
WHERE uuid IS NOT NULL AND abstract IS NOT NULL
  AND uuid NOT IN (SELECT id FROM valid)
GROUP BY uuid
