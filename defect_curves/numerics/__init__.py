"""NumPy routines that run inside Spark tasks on batches of pre-aggregated series."""
