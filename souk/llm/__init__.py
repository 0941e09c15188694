"""Operators for preparing text corpora: tokens, shards, filters, near copies, packing and vector search."""
