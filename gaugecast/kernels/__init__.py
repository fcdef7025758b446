"""Per-gauge NumPy kernels that run on executors, after Spark has reduced, windowed and partitioned the rows."""
