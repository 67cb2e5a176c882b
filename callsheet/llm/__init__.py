"""Prepare language model training data from a raw text corpus.

Filtering: ``url_rules``, ``quality``, ``languages``, ``toxicity``, ``language_model``, and ``filter_audit`` for filter
overlap. Deduplication: ``similarity_join``, ``fingerprints``. Chat data: ``conversation_repair``. Dataset assembly:
``token_counts``, ``mixing``, ``packing``, ``sharding``. Shared helpers: ``batches``, ``count_tables``, ``linking``,
``sampling``. Nothing else in the library depends on this package.
"""
