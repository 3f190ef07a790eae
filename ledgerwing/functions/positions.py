"""Where a row lies in its partition."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# monotonically_increasing_id() counts the rows of a partition in its lower 33 bits.
_ROW_COUNTER_MASK = 2**33 - 1


def row_number_in_partition() -> Column:
    """The row's place in its partition, from 1, without a window or a shuffle."""
    return F.monotonically_increasing_id().bitwiseAND(_ROW_COUNTER_MASK) + 1
