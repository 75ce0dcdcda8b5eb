"""Predefined queries over a folder containing the standard tables.

Each query takes a SparkSession and the data folder and returns a DataFrame. Queries that run a job write to a new
scratch folder and return the stored output; call the job in ``plans`` or ``streaming`` to choose the output path.

A query module's companion ``<module>_sql`` defines the expected results in DuckDB SQL. The tests compare the two.
"""
