-- Each exported paper's normalised DOI and the count of works rows with that DOI.
WITH works AS (
    SELECT lower(regexp_replace(doi, '^\s+|\s+$', '', 'g')) AS doi_norm, count(*) AS n
    FROM works_raw
    WHERE doi IS NOT NULL
    GROUP BY 1
), exported AS (
    SELECT key,
           lower(regexp_replace(regexp_replace(doi, '^\s+|\s+$', '', 'g'), '(?i)^(doi:|https?://[^/]+/)', '')) AS doi_norm
    FROM external_papers
)
SELECT e.key, e.doi_norm, coalesce(w.n, 0) AS works_rows
FROM exported e LEFT JOIN works w ON e.doi_norm = w.doi_norm
