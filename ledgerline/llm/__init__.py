"""Preparation of language-model training data: scoring, deduplication, mixing, sharding and packing.

Each module holds one operator with its general interface, and the job that
runs it over a folder of landed tables (``documents``, ``labels``,
``conversations``). Nothing else in the library depends on this package.
"""
