"""DataFrame -> DataFrame building blocks. Every operator is built from Spark's own
relational operators; none collects data to the driver."""
