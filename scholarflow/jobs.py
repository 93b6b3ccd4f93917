"""The catalogue of jobs that run over a table folder, by name.

Every job takes `(spark, tables_dir)` and returns a DataFrame; keyword
parameters (keywords, question id, k, encoder name, ...) have defaults and
can be passed when calling the function directly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scholarflow.plans import corpus, embeddings, fulltext, maps, reports, review, search, works
from scholarflow.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # everything at once
    "review_from_dumps": review.review_from_dumps,
    # works
    "ingest_works": works.ingest_works,
    "ingest_works_wide_authors": works.ingest_works_wide_authors,
    "shard_batches": works.shard_batches,
    "dedupe_works": works.dedupe_works,
    "doi_case_variants": works.doi_case_variants,
    "paper_id_collisions": works.paper_id_collisions,
    "author_rows": works.author_rows,
    "author_affiliations": works.author_affiliations,
    "clean_abstracts": works.clean_abstracts,
    # corpora
    "build_corpus": corpus.build_corpus,
    "build_corpora_from_specs": corpus.build_corpora_from_specs,
    "corpus_overlap": corpus.corpus_overlap,
    "corpus_year_counts": corpus.corpus_year_counts,
    "corpus_citation_leaders": corpus.corpus_citation_leaders,
    "current_corpus": corpus.current_corpus,
    "completed_corpus": corpus.completed_corpus,
    "corpus_changes": corpus.corpus_changes,
    "screening_list": corpus.screening_list,
    "keyword_suggestions": corpus.keyword_suggestions,
    "keyword_set_recall": corpus.keyword_set_recall,
    "import_csv_corpus": corpus.import_csv_corpus,
    "combined_corpus": corpus.combined_corpus,
    "match_csv_to_works": corpus.match_csv_to_works,
    "apply_columns": corpus.apply_columns,
    # reports
    "title_listing": reports.title_listing,
    "title_listing_bibliographic": reports.title_listing_bibliographic,
    "title_listing_with_abstract": reports.title_listing_with_abstract,
    "count_by_year": reports.count_by_year,
    "count_by_affiliation": reports.count_by_affiliation,
    "affiliation_year_counts": reports.affiliation_year_counts,
    "venue_year_articles": reports.venue_year_articles,
    "venue_year_counts": reports.venue_year_counts,
    "author_bibliography": reports.author_bibliography,
    "author_paper_counts": reports.author_paper_counts,
    "label_topics": reports.label_topics,
    "topic_year_counts": reports.topic_year_counts,
    # vectors and search
    "check_vectors": search.check_vectors,
    "pending_embeddings": search.pending_embeddings,
    "semantic_search": search.semantic_search,
    "search_top_hits": search.search_top_hits,
    "batch_search": search.batch_search,
    "search_csv_corpus": search.search_csv_corpus,
    "related_papers": search.related_papers,
    "library_recommendations": search.library_recommendations,
    "approx_semantic_search": maps.approx_semantic_search,
    # embeddings
    "embed_corpus": embeddings.embed_corpus,
    "embed_csv_corpus": embeddings.embed_csv_corpus,
    "embed_named_corpora": embeddings.embed_named_corpora,
    "embed_questions": embeddings.embed_questions,
    "embed_all_abstracts": embeddings.embed_all_abstracts,
    "embed_sections": embeddings.embed_sections,
    "search_by_text": embeddings.search_by_text,
    "search_sections": embeddings.search_sections,
    # maps
    "map_papers_2d": maps.map_papers_2d,
    "topic_map": maps.topic_map,
    "topic_report": maps.topic_report,
    "cluster_abstracts": maps.cluster_abstracts,
    # full texts
    "scan_fulltext_files": fulltext.scan_fulltext_files,
    "missing_fulltext": fulltext.missing_fulltext,
    "fulltext_coverage": fulltext.fulltext_coverage,
    "orphan_fulltext_files": fulltext.orphan_fulltext_files,
    "hits_with_fulltext": fulltext.hits_with_fulltext,
    "fulltext_missed_papers": fulltext.fulltext_missed_papers,
    "split_sections": fulltext.split_sections,
    "methods_sections": fulltext.methods_sections,
    # streams
    "stream_ingest_works": streaming.stream_ingest_works,
    "stream_build_corpus": streaming.stream_build_corpus,
    "stream_count_by_year": streaming.stream_count_by_year,
    "stream_embed_corpus": streaming.stream_embed_corpus,
    "stream_missing_fulltext": streaming.stream_missing_fulltext,
}
