"""Operators that prepare a text corpus for training a language model.

Each operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and follows these rules:

* Null text is treated as an empty string. Rows with a null ``doc_id`` are dropped.
* Text is processed in full, regardless of length. Empty input produces an empty result.
* Extra columns may have any name and content. They never affect the result, and operators
  that return documents pass them through unchanged.

Tie-breaking and duplicate handling are documented on each operator.
"""
