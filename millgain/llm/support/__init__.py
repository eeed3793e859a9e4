"""Shared utilities for corpus operators: executor-side array kernels and skew-resistant query plans."""
