"""Relational and streaming operators built from Spark DataFrame primitives.

Operators that scan one key's rows in order (running totals, as-of lookups,
sessions, moving averages) split every key into epoch-aligned time chunks and
pass a small carry between consecutive chunks. A key that holds a large share
of all rows is then spread over many tasks instead of landing in one.
"""
