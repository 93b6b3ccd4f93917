-- Per stored paper vector id: rows, valid rows, distinct valid vectors, status, known work.
WITH v AS (
    SELECT id, embeddings,
           coalesce(embeddings IS NOT NULL AND len(embeddings) = 32 AND list_bool_and(list_transform(embeddings, lambda x: isfinite(x)))
                    AND list_dot_product(CAST(embeddings AS DOUBLE[]), CAST(embeddings AS DOUBLE[])) > 0, false) AS valid
    FROM paper_vectors
),
report AS (
    SELECT id, count(*) AS rows, count(*) FILTER (WHERE valid) AS valid_rows,
           count(DISTINCT CASE WHEN valid THEN embeddings END) AS distinct_valid
    FROM v
    GROUP BY id
),
works AS (SELECT DISTINCT left(sha256(doi), 10) AS id FROM works_raw WHERE doi IS NOT NULL)
SELECT id, rows, valid_rows, distinct_valid,
       CASE WHEN distinct_valid = 1 THEN 'ok' WHEN distinct_valid = 0 THEN 'missing' ELSE 'conflict' END AS status,
       id IN (SELECT id FROM works) AS in_works
FROM report
