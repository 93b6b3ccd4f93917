-- Stored '.pdf' files (case-sensitive) with the file name as paper id.
WITH pdf AS (
    SELECT path, regexp_extract(path, '([^/]*)\.pdf$', 1) AS stem, length
    FROM fulltext_files
    WHERE suffix(path, '.pdf')
)
SELECT path, stem, length FROM pdf
