"""Operators that prepare text corpora for training language models.

Document operators read only the ``doc_id`` and ``text`` columns unless documented otherwise. They handle edge cases
consistently:

* Null text is treated as empty, and texts are never truncated.
* Every input row produces a result, including duplicate rows and rows with a null id. Empty input gives empty output.
* Other columns never affect the result, regardless of their names. Operators that return documents pass them through.
"""
