-- The default keyword corpus after missing abstracts were filled in from other
-- works rows with the same DOI, or else from the exported list.
WITH works AS (
    SELECT *, nullif(lower(regexp_replace(doi, '^\s+|\s+$', '', 'g')), '') AS doi_norm
    FROM works_raw
), deposited AS (
    SELECT doi_norm, abstract
    FROM works
    WHERE abstract IS NOT NULL AND doi_norm IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doi_norm ORDER BY created.timestamp DESC NULLS LAST, abstract) = 1
), exported AS (
    SELECT lower(regexp_replace(regexp_replace(doi, '^\s+|\s+$', '', 'g'), '(?i)^(doi:|https?://[^/]+/)', '')) AS doi_norm,
           abstract_note
    FROM external_papers
    WHERE abstract_note IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doi_norm ORDER BY key NULLS LAST, abstract_note) = 1
), filled AS (
    SELECT w.* REPLACE (coalesce(w.abstract, d.abstract, e.abstract_note) AS abstract),
           CASE WHEN w.abstract IS NOT NULL THEN 'own' WHEN d.abstract IS NOT NULL THEN 'works' ELSE 'export' END AS abstract_source
    FROM works w
    LEFT JOIN deposited d ON w.doi_norm = d.doi_norm
    LEFT JOIN exported e ON w.doi_norm = e.doi_norm
)
SELECT
    left(sha256(doi), 10) AS uuid,
    doi,
    title[1] AS title,
    author[1].family || ', ' || author[1].given AS first_author,
    CAST(published.date_parts[1][1] AS INTEGER) AS year,
    regexp_replace(
        replace(
            regexp_replace(regexp_replace(abstract, 'Abstract', '', 'g'), '<[^>]+>', '', 'g'),
            chr(10), ' '),
        '^\p{Zs}+|\p{Zs}+$', '', 'g') AS abstract,
    abstract_source
FROM filled
WHERE type = 'journal-article'
  AND abstract IS NOT NULL
  AND author[1].family IS NOT NULL
  AND regexp_matches(abstract, 'adaptation', 'is')
  AND regexp_matches(abstract, 'mortality', 'is')
  AND regexp_matches(abstract, 'temperature', 'is')
