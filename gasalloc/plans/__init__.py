"""Predefined jobs over a directory of input tables.

Each job takes a session and the directory, or ``Inputs`` that locate the tables individually, has defaults for
all other parameters, and returns a DataFrame.
Jobs that write data do so under ``output``, which defaults to a temporary directory scoped to
the Spark application. Each ``*_sql`` module defines the expected results of the matching job module in
plain, unoptimized, row-level DuckDB SQL, and the tests compare the jobs against it.
"""
