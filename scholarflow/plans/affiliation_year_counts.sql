-- Works per (year, first author's first non-null affiliation name).
WITH firsts AS (
    SELECT CAST(published.date_parts[1][1] AS INTEGER) AS year,
           list_filter(list_transform(author[1].affiliation, lambda a: a.name),
                       lambda n: n IS NOT NULL)[1] AS affiliation
    FROM works_raw
)
SELECT year, affiliation, count(*) AS papers
FROM firsts
WHERE year IS NOT NULL AND affiliation IS NOT NULL
GROUP BY year, affiliation
