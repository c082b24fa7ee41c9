"""Vectorized kernels that run within a single task on a chunk, shard or tile of bounded size."""
