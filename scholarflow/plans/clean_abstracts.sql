-- Every stored abstract cleaned: 'Abstract' and tags deleted, line feeds to spaces, trimmed.
SELECT shard, item, doi,
       regexp_replace(
           replace(
               regexp_replace(regexp_replace(abstract, 'Abstract', '', 'g'), '<[^>]+>', '', 'g'),
               chr(10), ' '),
           '^\p{Zs}+|\p{Zs}+$', '', 'g') AS abstract
FROM works_raw
WHERE abstract IS NOT NULL
