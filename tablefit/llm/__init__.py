"""Operators that prepare text corpora for training language models.

Extraction, filtering, near-duplicate joins, secret and licence scans, source
mixing, sequence packing, vector search and archive audits, each a Spark job
over a whole table.  Nothing outside this subpackage imports it.
"""
