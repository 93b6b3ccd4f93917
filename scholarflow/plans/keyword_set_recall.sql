-- How many papers of the exported list each named keyword set finds.
WITH works AS (
    SELECT lower(regexp_replace(doi, '^\s+|\s+$', '', 'g')) AS doi,
           abstract,
           coalesce(type = 'journal-article' AND abstract IS NOT NULL AND author[1].family IS NOT NULL, false) AS eligible
    FROM works_raw
    WHERE doi IS NOT NULL
), listed AS (
    SELECT DISTINCT lower(regexp_replace(regexp_replace(doi, '^\s+|\s+$', '', 'g'), '(?i)^(doi:|https?://[^/]+/)', '')) AS doi
    FROM external_papers
), known AS (
    SELECT doi, bool_or(eligible) AS reachable
    FROM works
    WHERE doi <> '' AND doi IN (SELECT doi FROM listed)
    GROUP BY doi
), members AS (
    SELECT DISTINCT s.corpus_name, w.doi
    FROM works w
    JOIN corpus_specs s
      ON len(s.keywords) = 0
      OR list_bool_and(list_transform(s.keywords, lambda k: regexp_matches(w.abstract, k, 'is')))
    WHERE w.eligible AND w.doi <> ''
), counts AS (
    SELECT s.corpus_name,
           count(m.doi) AS papers,
           count(k.doi) AS found
    FROM corpus_specs s
    LEFT JOIN members m ON m.corpus_name = s.corpus_name
    LEFT JOIN known k ON k.doi = m.doi
    GROUP BY s.corpus_name
)
SELECT c.corpus_name,
       c.papers,
       (SELECT count(*) FROM known) AS known,
       (SELECT count(*) FROM known WHERE reachable) AS reachable,
       c.found,
       c.found / nullif((SELECT count(*) FROM known), 0) AS recall,
       c.found / nullif(c.papers, 0) AS precision
FROM counts c
