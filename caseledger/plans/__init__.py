"""Read-only reports and analyses.

Each ``*_sql`` module holds plain DuckDB SQL reference queries for its sibling module, which the
tests use to compute expected results.
"""
