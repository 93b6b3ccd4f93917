-- The 30 most cited default-keyword corpus papers of each year, by current record.
WITH papers AS (
    SELECT DISTINCT doi
    FROM works_raw
    WHERE type = 'journal-article'
      AND doi IS NOT NULL
      AND abstract IS NOT NULL
      AND author[1].family IS NOT NULL
      AND regexp_matches(abstract, 'adaptation', 'is')
      AND regexp_matches(abstract, 'mortality', 'is')
      AND regexp_matches(abstract, 'temperature', 'is')
),
records AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY doi
            ORDER BY created."timestamp" DESC NULLS LAST,
                TRY_CAST(split_part(shard, '.', 1) AS BIGINT) NULLS LAST,
                item NULLS LAST,
                is_referenced_by_count DESC NULLS LAST
        ) AS age
    FROM works_raw
    WHERE doi IN (SELECT doi FROM papers)
),
leaders AS (
    SELECT
        CAST(published.date_parts[1][1] AS INTEGER) AS year,
        doi,
        title[1] AS title,
        author[1].family || ', ' || author[1].given AS first_author,
        is_referenced_by_count AS citations
    FROM records
    WHERE age = 1
)
SELECT year, rank, doi, title, first_author, citations
FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY citations DESC NULLS LAST, doi) AS rank FROM leaders)
WHERE rank <= 30
