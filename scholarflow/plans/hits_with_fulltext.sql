-- Top 59 hits for question 1000003 that have a stored full text, by first author.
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
question AS (
    SELECT CAST(embedding AS DOUBLE[]) AS a FROM questions WHERE question_id = 1000003
),
vecs AS (
    SELECT id, CAST(embeddings AS DOUBLE[]) AS b FROM paper_vectors
    WHERE embeddings IS NOT NULL AND len(embeddings) = 32
),
scores AS (
    SELECT v.id AS uuid, max(CASE WHEN q.a IS NOT NULL AND v.b IS NOT NULL AND list_bool_and(list_transform(q.a, lambda x: isfinite(x))) AND list_bool_and(list_transform(v.b, lambda x: isfinite(x)))
                  AND list_dot_product(q.a, q.a) > 0 AND list_dot_product(v.b, v.b) > 0
             THEN list_dot_product(q.a, v.b) / (sqrt(list_dot_product(q.a, q.a)) * sqrt(list_dot_product(v.b, v.b))) END) AS cos_sim
    FROM vecs v CROSS JOIN question q
    WHERE v.id IN (SELECT uuid FROM corpus)
    GROUP BY v.id
),
ranked AS (
    SELECT uuid, cos_sim, row_number() OVER (ORDER BY cos_sim DESC NULLS LAST, uuid) AS rank
    FROM scores
),
meta AS (
    SELECT uuid, min(struct_pack(title := title, first_author := first_author, year := year)) AS m
    FROM corpus
    GROUP BY uuid
),
hits AS (
    SELECT CAST(r.rank AS INTEGER) AS rank, r.uuid, r.cos_sim, m.m.title AS title, m.m.first_author AS first_author, m.m.year AS year
    FROM ranked r JOIN meta m ON r.uuid = m.uuid
    WHERE r.rank <= 59
),
pdf AS (
    SELECT path, regexp_extract(path, '([^/]*)\.pdf$', 1) AS stem, length
    FROM fulltext_files
    WHERE suffix(path, '.pdf')
),
stored AS (
    SELECT DISTINCT stem AS uuid FROM pdf WHERE length > 0
)
SELECT DISTINCT uuid, doi, title, first_author, year
FROM corpus
WHERE uuid IN (SELECT uuid FROM hits WHERE uuid IN (SELECT uuid FROM stored))
ORDER BY first_author ASC NULLS LAST, uuid, doi
