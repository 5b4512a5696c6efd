"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and packing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They select
their required columns first, so extra input columns never cause name collisions. Nothing else in Cuadre
depends on this package.
"""
