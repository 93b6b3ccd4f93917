-- Dump files ordered by number and cut into consecutive groups of 200.
WITH shards AS (
    SELECT shard, CAST(split_part(shard, '.', 1) AS BIGINT) AS shard_number, count(*) AS records
    FROM works_raw
    GROUP BY shard
), ranked AS (
    SELECT *, (row_number() OVER (ORDER BY shard_number, shard) - 1) // 200 AS grp
    FROM shards
)
SELECT shard, shard_number, records,
       CAST(min(shard_number) OVER (PARTITION BY grp) AS VARCHAR) || '_' ||
       CAST(max(shard_number) OVER (PARTITION BY grp) AS VARCHAR) AS batch
FROM ranked
