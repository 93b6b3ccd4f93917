-- The imported paper list scored against question 1000003 by its stored vectors.
WITH question AS (
    SELECT CAST(embedding AS DOUBLE[]) AS a FROM questions WHERE question_id = 1000003
),
vecs AS (
    SELECT id, CAST(embeddings AS DOUBLE[]) AS b FROM csv_vectors WHERE embeddings IS NOT NULL AND len(embeddings) = 32
)
SELECT e.key, e.title, CASE WHEN q.a IS NOT NULL AND v.b IS NOT NULL AND list_bool_and(list_transform(q.a, lambda x: isfinite(x))) AND list_bool_and(list_transform(v.b, lambda x: isfinite(x)))
              AND list_dot_product(q.a, q.a) > 0 AND list_dot_product(v.b, v.b) > 0
         THEN list_dot_product(q.a, v.b) / (sqrt(list_dot_product(q.a, q.a)) * sqrt(list_dot_product(v.b, v.b))) END AS cos_sim
FROM external_papers e
JOIN vecs v ON v.id = e.key
CROSS JOIN question q
ORDER BY cos_sim DESC NULLS LAST, e.key
