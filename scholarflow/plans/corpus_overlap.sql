-- Distinct papers per corpus and shared by each pair of named corpora.
WITH tagged AS (
    SELECT s.corpus_name,
           left(sha256(w.doi), 10) AS uuid,
           w.doi,
           w.title[1] AS title,
           w.author[1].family || ', ' || w.author[1].given AS first_author,
           CAST(w.published.date_parts[1][1] AS INTEGER) AS year,
           regexp_replace(
            replace(
                regexp_replace(regexp_replace(w.abstract, 'Abstract', '', 'g'), '<[^>]+>', '', 'g'),
                chr(10), ' '),
            '^\p{Zs}+|\p{Zs}+$', '', 'g') AS abstract
    FROM works_raw w
    JOIN corpus_specs s
      ON len(s.keywords) = 0
      OR list_bool_and(list_transform(s.keywords, lambda k: regexp_matches(w.abstract, k, 'is')))
    WHERE w.type = 'journal-article'
      AND w.abstract IS NOT NULL
      AND w.author[1].family IS NOT NULL
),
members AS (SELECT DISTINCT corpus_name, uuid FROM tagged WHERE uuid IS NOT NULL),
sizes AS (SELECT corpus_name, count(*) AS size FROM members GROUP BY corpus_name),
pairs AS (
    SELECT a.corpus_name AS corpus_a, b.corpus_name AS corpus_b
    FROM corpus_specs a JOIN corpus_specs b ON a.corpus_name < b.corpus_name
),
shared AS (
    SELECT a.corpus_name AS corpus_a, b.corpus_name AS corpus_b, count(*) AS shared
    FROM members a JOIN members b ON a.uuid = b.uuid AND a.corpus_name < b.corpus_name
    GROUP BY 1, 2
)
SELECT p.corpus_a, p.corpus_b,
       coalesce(sa.size, 0) AS size_a, coalesce(sb.size, 0) AS size_b, coalesce(sh.shared, 0) AS shared
FROM pairs p
LEFT JOIN sizes sa ON sa.corpus_name = p.corpus_a
LEFT JOIN sizes sb ON sb.corpus_name = p.corpus_b
LEFT JOIN shared sh ON sh.corpus_a = p.corpus_a AND sh.corpus_b = p.corpus_b
