-- Flat works with four author slots: rows without an author list dropped,
-- authors cut to four, given_N, family_N and affiliation_N added.
SELECT doi, title[1] AS title, url,
       published.date_parts AS published_date_parts,
       created.date_parts AS created_date_parts,
       created.date_time AS created_date_time,
       created."timestamp" AS created_timestamp,
       publisher, is_referenced_by_count,
       container_title[1] AS container_title,
       reference_count, type, volume,
       journal_issue.issue AS journal_issue_issue,
       journal_issue.published_print.date_parts AS journal_issue_published_print_date_parts,
       journal_issue.published_online.date_parts AS journal_issue_published_online_date_parts,
       language, author[1:4] AS author, link, abstract,
       CAST(published.date_parts[1][1] AS INTEGER) AS year,
       author[1].given AS given_1,
       author[2].given AS given_2,
       author[3].given AS given_3,
       author[4].given AS given_4,
       author[1].family AS family_1,
       author[2].family AS family_2,
       author[3].family AS family_3,
       author[4].family AS family_4,
       CASE WHEN len(author[1].affiliation) > 0 THEN list_filter(list_transform(author[1].affiliation, lambda a: a.name), lambda n: n IS NOT NULL) END AS affiliation_1,
       CASE WHEN len(author[2].affiliation) > 0 THEN list_filter(list_transform(author[2].affiliation, lambda a: a.name), lambda n: n IS NOT NULL) END AS affiliation_2,
       CASE WHEN len(author[3].affiliation) > 0 THEN list_filter(list_transform(author[3].affiliation, lambda a: a.name), lambda n: n IS NOT NULL) END AS affiliation_3,
       CASE WHEN len(author[4].affiliation) > 0 THEN list_filter(list_transform(author[4].affiliation, lambda a: a.name), lambda n: n IS NOT NULL) END AS affiliation_4
FROM works_raw
WHERE author IS NOT NULL
