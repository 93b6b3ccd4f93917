-- Topic label of each default-keyword corpus title; first matching pattern wins.
WITH corpus AS (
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
            '^\p{Zs}+|\p{Zs}+$', '', 'g') AS abstract
    FROM works_raw
    WHERE type = 'journal-article'
      AND abstract IS NOT NULL
      AND author[1].family IS NOT NULL
      AND regexp_matches(abstract, 'adaptation', 'is')
      AND regexp_matches(abstract, 'mortality', 'is')
      AND regexp_matches(abstract, 'temperature', 'is')
)
SELECT uuid, title,
    CASE
        WHEN regexp_matches(title, 'codes | regulation') THEN 'heat_codes'
        WHEN regexp_matches(title, 'urban | space | trees') THEN 'urban_planning'
        WHEN regexp_matches(title, 'alert | information') THEN 'information'
        WHEN regexp_matches(title, 'wildfire | smoke') THEN 'wildfire'
        ELSE 'other'
    END AS topic
FROM corpus
