-- For every corpus paper with one distinct valid vector, its five most similar others.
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
),
points AS (
    SELECT id AS uuid, CAST(min(embeddings) AS DOUBLE[]) AS e
    FROM valid
    WHERE id IN (SELECT uuid FROM corpus)
    GROUP BY id
    HAVING count(DISTINCT embeddings) = 1
),
pairs AS (
    SELECT a.uuid, b.uuid AS neighbor,
           list_dot_product(a.e, b.e) / (sqrt(list_dot_product(a.e, a.e)) * sqrt(list_dot_product(b.e, b.e))) AS cos_sim
    FROM points a JOIN points b ON a.uuid <> b.uuid
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY cos_sim DESC, neighbor) AS rank
    FROM pairs
)
SELECT uuid, CAST(rank AS INTEGER) AS rank, neighbor, cos_sim
FROM ranked
WHERE rank <= 5
