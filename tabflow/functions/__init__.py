"""Column expressions shared by the jobs: all built-in Spark functions, no UDFs."""

from tabflow.functions.binning import AGE_EDGES, AGE_LABELS, bin_numeric
from tabflow.functions.hashing import hash_bucket, split_label
from tabflow.functions.rounding import round_half_up

__all__ = ["AGE_EDGES", "AGE_LABELS", "bin_numeric",
           "hash_bucket", "split_label", "round_half_up"]
