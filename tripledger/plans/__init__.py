"""Named queries. Each takes a SparkSession and the input table directory and returns a DataFrame.

Queries that also write data take an `output` directory, which defaults to a new directory under
`spark.checkpoint.dir`. Where a query can be expressed in SQL, the adjacent `*_sql` module provides
a DuckDB reference implementation, and the tests compare the two.
"""
