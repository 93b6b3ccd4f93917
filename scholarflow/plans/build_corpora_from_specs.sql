-- Rows of every named keyword corpus of corpus_specs, tagged with the corpus name.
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
