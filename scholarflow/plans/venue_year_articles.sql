-- Journal articles of 2020 whose first venue contains 'development' (case-sensitive).
SELECT container_title[1] AS container_title, title[1] AS title, type, url,
       CAST(published.date_parts[1][1] AS INTEGER) AS year
FROM works_raw
WHERE type = 'journal-article'
  AND CAST(published.date_parts[1][1] AS INTEGER) = 2020
  AND contains(container_title[1], 'development')
