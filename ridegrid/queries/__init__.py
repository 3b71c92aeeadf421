"""Predefined analytical queries. Each takes a SparkSession and the directory of the raw tables.

Every query module has a companion ``*_sql`` module with a reference implementation in DuckDB SQL.
The tests check that both produce the same results.
"""
