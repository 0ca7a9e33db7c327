"""Preparing text corpora for language-model training: filtering, deduplication, packing, sharding.

Every operator takes DataFrames and returns DataFrames. Nothing else in the library depends on this
subpackage.
"""
