-- Stored DOI strings whose trimmed, lower-cased key is shared with another string.
WITH dois AS (
    SELECT doi, count(*) AS rows, lower(regexp_replace(doi, '^\s+|\s+$', '', 'g')) AS doi_key
    FROM works_raw
    WHERE doi IS NOT NULL
    GROUP BY doi
)
SELECT doi, doi_key, rows
FROM dois
WHERE doi_key IN (SELECT doi_key FROM dois GROUP BY doi_key HAVING count(*) > 1)
