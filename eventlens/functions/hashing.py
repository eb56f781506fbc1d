"""Hash expressions for salting, bucketing and bitmap positions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The hourly visitor bitmap has 2^30 positions, and the digit hash uses base 32.
BITMAP_BITS = 1 << 30
DIGIT_BASE = 32
# Default number of hash buckets for job state.
STATE_BUCKETS = 8


def salt(row_id: str, num_salts: int) -> Column:
    """Assign each row one of ``num_salts`` salt values. Unlike ``rand``, this is deterministic across task retries."""
    if num_salts < 1:
        raise ValueError(f"There must be at least one part, not {num_salts}")
    return F.expr(f"pmod(xxhash64({row_id}), {num_salts})").alias("salt")


def digit_position(member: str) -> Column:
    """Compute a bitmap position by treating the ID's character codes as base-32 digits.

    Only the last six characters affect the 30-bit result, so IDs that share them collide.
    """
    terms = (
        f"ascii(substr(string({member}), {-1 - exponent}, 1)) * {DIGIT_BASE**exponent}L"
        for exponent in range(6)
    )
    return F.expr(f"({' + '.join(terms)}) % {BITMAP_BITS}")


def uniform_position(member: str) -> Column:
    """Compute a bitmap position by hashing the full ID, with far fewer collisions than ``digit_position``."""
    return F.expr(f"pmod(xxhash64({member}), {BITMAP_BITS})")


def bitmap_position(member: str, method: str) -> Column:
    """Compute a member's bitmap position using the ``digits`` or ``uniform`` hash method."""
    hash_functions = {"digits": digit_position, "uniform": uniform_position}
    if method not in hash_functions:
        raise ValueError(
            f"Unknown bitmap hash {method!r}; choose from {sorted(hash_functions)}"
        )
    return hash_functions[method](member)


def hash_bucket_sql(key: str, num_buckets: int) -> str:
    """Return the SQL expression for a key's hash bucket, used to partition job state."""
    if num_buckets < 1:
        raise ValueError(f"There must be at least one bucket, not {num_buckets}")
    return f"pmod(xxhash64({key}), {num_buckets})"
