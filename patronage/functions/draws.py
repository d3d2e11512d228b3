"""Hash-based random draws that are deterministic across retries, reordering and repartitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_draw(key_col: str, seed: int, salt: str) -> Column:
    """Hash each key to a uniform value in [0, 1). Different salts give independent draws."""
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), F.col(key_col).cast("string"))
    return F.shiftrightunsigned(key_hash, 11) / float(2**53)
