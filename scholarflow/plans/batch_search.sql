-- The 30 best distinct corpus papers for every question with a 32-value embedding.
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
qs AS (
    SELECT question_id, CAST(embedding AS DOUBLE[]) AS a FROM questions WHERE embedding IS NOT NULL AND len(embedding) = 32
),
vecs AS (
    SELECT id, CAST(embeddings AS DOUBLE[]) AS b FROM paper_vectors
    WHERE embeddings IS NOT NULL AND len(embeddings) = 32
),
scores AS (
    SELECT q.question_id, v.id AS uuid, max(CASE WHEN q.a IS NOT NULL AND v.b IS NOT NULL AND list_bool_and(list_transform(q.a, lambda x: isfinite(x))) AND list_bool_and(list_transform(v.b, lambda x: isfinite(x)))
                  AND list_dot_product(q.a, q.a) > 0 AND list_dot_product(v.b, v.b) > 0
             THEN list_dot_product(q.a, v.b) / (sqrt(list_dot_product(q.a, q.a)) * sqrt(list_dot_product(v.b, v.b))) END) AS cos_sim
    FROM qs q CROSS JOIN vecs v
    WHERE v.id IN (SELECT uuid FROM corpus)
    GROUP BY q.question_id, v.id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY cos_sim DESC NULLS LAST, uuid) AS rank
    FROM scores
)
SELECT question_id, CAST(rank AS INTEGER) AS rank, uuid, cos_sim
FROM ranked
WHERE rank <= 30
