"""Preparation of text corpora for language-model training.

Each module is one operator over a table of documents (``doc_id``, ``text``,
``source``, ...): duplicate removal, personal data, token counts, quality,
source mixing, benchmark leaks and licence notices. ``queries`` applies each
operator to the tables of a folder.
"""
