"""Ready-made jobs. Each takes a session and a folder of tables and returns its result as a DataFrame.

Jobs that write take an `output` folder, by default a new one in the shared scratch space, and leave
their input as it is. Beside each module, a `_sql` module restates its results in DuckDB SQL for the tests.
"""
