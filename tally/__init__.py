"""Batch analytics on Spark for text corpora, baskets, reviews and station occupancy.

Operators are lazy DataFrame-to-DataFrame functions in ``tally.operators``,
column expressions in ``tally.functions``, readers and writers in
``tally.sources`` and ``tally.sinks``, queries over a folder of tables in
``tally.plans``, file-to-file jobs in ``tally.jobs`` and incremental
versions in ``tally.streaming``.
"""
