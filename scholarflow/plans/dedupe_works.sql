-- One row per stored DOI: its row count and the latest-registered row's fields.
WITH ranked AS (
    SELECT *,
           count(*) OVER (PARTITION BY doi) AS copies,
           row_number() OVER (
               PARTITION BY doi
               ORDER BY created."timestamp" DESC NULLS LAST,
                        CAST(split_part(shard, '.', 1) AS BIGINT) ASC,
                        item ASC) AS rn
    FROM works_raw
    WHERE doi IS NOT NULL
)
SELECT doi, copies, title[1] AS title, CAST(published.date_parts[1][1] AS INTEGER) AS year,
       type, created."timestamp" AS created_timestamp
FROM ranked
WHERE rn = 1
