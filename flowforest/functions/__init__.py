"""Column expressions and per-batch kernels used by the operators."""
