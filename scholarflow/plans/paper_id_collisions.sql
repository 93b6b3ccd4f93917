-- Distinct DOIs sharing their 10-hex-digit paper id with another distinct DOI.
WITH dois AS (
    SELECT DISTINCT doi, left(sha256(doi), 10) AS uuid
    FROM works_raw
    WHERE doi IS NOT NULL
)
SELECT uuid, doi
FROM dois
WHERE uuid IN (SELECT uuid FROM dois GROUP BY uuid HAVING count(*) > 1)
