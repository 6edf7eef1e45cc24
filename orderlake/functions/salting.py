"""Key salting for skewed joins with known group sizes. The salt count scales with group size, so most keys get one."""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64


def assign_salt(
    member_col: Column | str, group_size_col: str, bucket_size: int
) -> Column:
    """Assign a salt to a group member. The salt is hash-based, so it is deterministic across task retries."""
    return pmod(xxhash64(member_col), _salt_count(group_size_col, bucket_size)).cast(
        "int"
    )


def explode_salts(group_size_col: str, bucket_size: int) -> Column:
    """Generate one row per salt of a group, to replicate the other side of the join."""
    return explode(sequence(lit(0), _salt_count(group_size_col, bucket_size) - 1))


def _salt_count(group_size_col: str, bucket_size: int) -> Column:
    return ceil(col(group_size_col) / bucket_size).cast("int")
