"""NumPy and Arrow kernels that process bounded batches of data within a single task."""
