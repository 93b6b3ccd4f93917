-- One row per named affiliation entry of every author of every work row.
WITH authors AS (
    SELECT shard, item, doi, author, unnest(range(1, len(author) + 1)) AS author_num
    FROM works_raw
    WHERE len(author) > 0
), affs AS (
    SELECT shard, item, doi, author_num, author[author_num].affiliation AS aff,
           unnest(range(1, len(author[author_num].affiliation) + 1)) AS aff_num
    FROM authors
    WHERE len(author[author_num].affiliation) > 0
)
SELECT shard, item, doi, CAST(author_num AS INTEGER) AS author_num, CAST(aff_num AS INTEGER) AS aff_num,
       aff[aff_num].name AS affiliation
FROM affs
WHERE aff[aff_num].name IS NOT NULL
