-- Works of 2020 per first author's first non-null affiliation name, largest first.
WITH firsts AS (
    SELECT CAST(published.date_parts[1][1] AS INTEGER) AS year,
           list_filter(list_transform(author[1].affiliation, lambda a: a.name),
                       lambda n: n IS NOT NULL)[1] AS affiliation
    FROM works_raw
)
SELECT affiliation, count(*) AS papers
FROM firsts
WHERE year = 2020 AND affiliation IS NOT NULL
GROUP BY affiliation
ORDER BY papers DESC, affiliation ASC
