"""Operators that turn crawled text into training data for language models.

* Ingestion: ``warc`` and ``revisits`` (web archives), ``main_text`` (HTML), ``quotations`` (email).
* Filtering: ``language``, ``quality``, ``decontamination``.
* Deduplication: ``simhash``, ``substrings``, ``embeddings``.
* Dataset mixing: ``mixing``.

``queries`` applies them to a data directory. Nothing else in the library depends on this package.
"""
