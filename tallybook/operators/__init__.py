"""Table-level operators: loading rules, integrity checks, cleaning and analytics kernels."""
