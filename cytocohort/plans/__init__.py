"""Data pipelines for the trial, with one package per subject area.

In each package, `queries` defines the named queries, which take a session and a data directory.
The adjacent `.sql` files are DuckDB reference implementations that the tests compare them against.
`jobs` defines the steps that write output, and the other modules hold DataFrame transformations.
"""
