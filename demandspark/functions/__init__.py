"""Column expressions used across the jobs; all are built-in Spark functions."""
from demandspark.functions.dates import day_of_week, parse_day_first
from demandspark.functions.hashing import hash_bucket, key_text, seeded_hash
from demandspark.functions.numeric import finite_or_null, is_missing
from demandspark.functions.text import strip_space, squeeze_spaces

__all__ = [
    "day_of_week",
    "finite_or_null",
    "hash_bucket",
    "is_missing",
    "key_text",
    "parse_day_first",
    "seeded_hash",
    "squeeze_spaces",
    "strip_space",
]
