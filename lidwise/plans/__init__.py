"""The jobs, grouped by subject.

In each package, the modules turn DataFrames into DataFrames, ``queries`` runs them on a folder of
tables, and each ``.sql`` file states one result independently in DuckDB's SQL for the tests.
"""
