-- Every word of the keyword corpus with how well it alone would select it.
WITH articles AS (
    SELECT regexp_matches(abstract, 'adaptation', 'is')
           AND regexp_matches(abstract, 'mortality', 'is')
           AND regexp_matches(abstract, 'temperature', 'is') AS inside,
           list_distinct(regexp_extract_all(
               lower(regexp_replace(abstract, '<[^>]+>', ' ', 'g')), '[\p{L}\p{M}]+')) AS words
    FROM works_raw
    WHERE type = 'journal-article' AND abstract IS NOT NULL AND author[1].family IS NOT NULL
), counts AS (
    SELECT word, count(*) FILTER (WHERE inside) AS corpus_rows, count(*) AS articles
    FROM (SELECT inside, unnest(words) AS word FROM articles)
    GROUP BY word
), corpus AS (
    SELECT count(*) AS size FROM articles WHERE inside
)
SELECT word, corpus_rows, articles,
       corpus_rows / articles AS precision,
       corpus_rows / size AS recall,
       2 * corpus_rows / (articles + size) AS f1
FROM counts, corpus
WHERE corpus_rows > 0
