-- Stored '.pdf' files whose name is the paper id of no work.
WITH pdf AS (
    SELECT path, regexp_extract(path, '([^/]*)\.pdf$', 1) AS stem, length
    FROM fulltext_files
    WHERE suffix(path, '.pdf')
)
SELECT path, stem, length
FROM pdf
WHERE stem NOT IN (SELECT left(sha256(doi), 10) FROM works_raw WHERE doi IS NOT NULL)
