"""Operators that prepare text and vectors for training language models.

Nothing else in the library imports this subpackage.  Each module holds one operator with a
general interface; :mod:`fleetlake.llm.queries` applies them to the ``documents`` and
``embeddings`` tables.
"""
