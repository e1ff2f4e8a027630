"""Operators that turn a raw text corpus into training data for a language model.

They cover filtering (``compression``, ``toxicity``, ``secret_scan``), deduplication (``jaccard``,
``repeats``), scoring and search (``language_model``, ``pivot_search``) and output layout
(``mixing``, ``packing``, ``token_files``). ``queries`` applies each to a directory of tables.
Nothing else in the library depends on this package.
"""
