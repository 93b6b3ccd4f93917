-- One row per author entry (an empty list gives one null row), numbered from 1.
WITH expanded AS (
    SELECT shard, item, doi, author,
           unnest(range(1, greatest(len(author), 1) + 1)) AS n
    FROM works_raw
    WHERE author IS NOT NULL
)
SELECT shard, item, doi, CAST(n AS INTEGER) AS author_num,
       author[n].given AS given, author[n].family AS family,
       CASE WHEN len(author[n].affiliation) > 0
            THEN list_filter(list_transform(author[n].affiliation, lambda a: a.name), lambda x: x IS NOT NULL)
       END AS affiliation
FROM expanded
