"""Size-bounded sampling for model fitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_RESOLUTION = 2**53


def bounded_sample(df: DataFrame, hash_col: Column, sample_size: int) -> DataFrame:
    """Return the first `sample_size` rows in hash order, or all rows if there are fewer.

    Pre-filtering to about twice the sample size keeps the total task output small, regardless of task count.
    """
    sort_key = F.pmod(hash_col, F.lit(HASH_RESOLUTION))
    fraction = min(1.0, (2 * sample_size + 100) / max(df.count(), 1))
    return (
        df.filter(sort_key < fraction * HASH_RESOLUTION)
        .orderBy(sort_key)
        .limit(sample_size)
    )
