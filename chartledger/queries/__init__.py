"""Ready-made queries: functions of a session and a data folder that return a DataFrame.

A data folder holds the registry's tables as `<name>.parquet` and is only read. A query that
loads tables does so in a scratch store, and returns rows of what it published there.

Each `*_sql` module states the same results in plain DuckDB SQL, with no regard for scale. The
tests compare the two.
"""
