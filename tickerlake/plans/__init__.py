"""Complete jobs, each a function of a session and the folder that holds the input tables.

Jobs that store something also take `out_dir`. Without it they write to a new folder under the
cluster's shared checkpoint folder. No job changes the input folder.

Each `*_sql` module restates its neighbor's results in DuckDB SQL, for the tests to compare.
"""
