-- The exported paper list with key renamed uuid and abstract_note renamed abstract.
SELECT key AS uuid, item_type, publication_year, author, title, publication_title, doi, url,
       abstract_note AS abstract, date_added, manual_tags
FROM external_papers
