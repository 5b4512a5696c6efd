"""Brute-force reference implementations of the queries in pure Python, used to validate the Spark results.

Each function is named after its query, takes the ``ReferenceData`` of an export, and yields the expected rows as
tuples. They share no logic with the library and reuse only its entity field lists.
"""
