"""Preparation of text corpora for language-model training.

Each module is one operator over DataFrames: ``quality_rules``,
``quality_classifier``, ``language_id``, ``near_duplicates``,
``decontamination``, ``byte_bpe``, ``token_records``, ``sharding``, ``warc``
and ``preferences``.  ``jobs`` applies them to a folder of tables.
"""
