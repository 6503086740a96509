"""Operators that prepare text corpora for training language models.

Each module holds one operator on documents (doc_id, text, ...), its general
function first and its job of (spark, data_dir) last. Nothing outside this
subpackage imports it.
"""
