"""Operators that prepare text corpora for training language models.

Each module holds one operator over a ``documents`` table (``doc_id``,
``text`` and any further columns), and a query function of
``(spark, data_dir)`` that applies it to the whole table.
"""
