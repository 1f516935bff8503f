"""Operators that prepare text for training language models.

Every operator takes DataFrames with the columns of ``documents`` (``doc_id``,
``text``, ``lang``, ``source``, ...) and returns a DataFrame. Nothing outside
this package imports it.
"""
