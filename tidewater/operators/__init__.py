"""DataFrame-to-DataFrame operators.  Each works on batch and, where Spark allows,
streaming DataFrames; none collects data to the driver."""
