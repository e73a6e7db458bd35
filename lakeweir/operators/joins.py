"""A lookup join that tolerates skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from lakeweir.functions.columns import all_of


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key, using null-safe equality. Join key types must match.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
    which the output of ``groupBy(keys)`` does not. Adding the key hash to the join condition forces a
    separate shuffle, and lets both sides sort by a number instead of by long keys.
    There is no broadcast hint: Spark broadcasts the lookup table only if it is small enough.
    """
    key_aliases = {key: f"_wanted_{key}" for key in keys}
    same_hash = xxhash64(*keys) == xxhash64(*key_aliases.values())
    same_keys = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), same_hash & same_keys, how
    ).drop(*key_aliases.values())
