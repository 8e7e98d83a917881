"""Predefined queries over a folder of standard tables.

Each query takes a session and that folder, and returns a DataFrame. Queries that run a job give
it a scratch location and read back its output. The `*_sql` modules provide DuckDB SQL equivalents
of the exact queries, and the tests compare the two.
"""
