"""Operators that prepare a text corpus for training a language model.

Operators take DataFrames and read only the columns they require, so extra columns have no effect.
Null text is treated as empty, and empty input produces empty output. Cross-document operators use
``doc_id`` as the key; see :func:`tierwise.llm.corpus.deduplicate_by_doc_id` for how null and
duplicate ids are handled.

Unlike the rest of the library, this package runs Python code on the executors, so it must be
importable there too.
"""
