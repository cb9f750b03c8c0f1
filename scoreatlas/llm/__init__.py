"""Prepare text corpora for language-model training: filtering, deduplication, mixing and packing.

A *documents* DataFrame has an integer ``doc_id`` column and a ``text`` column; some operators also read ``lang`` and
``source``. All operators follow these conventions and document any other behaviour in their own docstrings:

* Null text is treated as an empty string. Texts are processed whole, so each must fit in a task's memory.
* Every row is a document, even if its ``doc_id`` is null or duplicated.
* Reporting operators read only their documented columns. Filtering operators return
  all input columns unchanged, regardless of their names.
* Empty input produces an empty result with the usual schema.
"""
