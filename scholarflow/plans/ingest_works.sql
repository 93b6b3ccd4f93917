-- Flat works: nested objects as '_'-joined columns, first title and venue, publication year.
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
       language, author, link, abstract,
       CAST(published.date_parts[1][1] AS INTEGER) AS year
FROM works_raw
