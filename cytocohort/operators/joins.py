"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cytocohort.functions.sql import is_in

# Number of hot keys to salt, so that no unsalted key has more than about 1% of the rows.
SALTED_KEYS = 100
KEY_SAMPLE_FRACTION = 0.01
SALTS_PER_PARTITION = 4

# Maximum Bloom filter size in 64-bit words. Each key sets a few bits within a single word.
BLOOM_WORDS = 2**20
BLOOM_BITS_PER_KEY = 3


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join `df` to a lookup table with one row per key. `how` is inner, left, semi or anti.

    If either side is below the session's broadcast threshold, skew is harmless and Spark plans the
    join. Otherwise, hot keys are salted across all partitions using `spread_by`, which should vary
    from row to row, and the matching lookup rows are replicated for each salt. Adaptive query
    execution (AQE) isn't sufficient here: it doesn't split a skewed join whose partitioning is
    shared with an upstream or downstream aggregation.
    """
    if is_broadcastable(lookup_df) or is_broadcastable(df):
        return df.join(lookup_df, list(keys), how)

    key_hash = f"xxhash64({', '.join(keys)})"
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot_key = is_in(key_hash, find_hot_keys(df, key_hash))
    n_salts = f"if({is_hot_key}, {SALTS_PER_PARTITION * n_partitions}L, 1L)"
    salted = df.selectExpr("*", f"pmod(xxhash64({spread_by}), {n_salts}) AS _salt")
    replicated = lookup_df.selectExpr(
        "*", f"explode(sequence(0L, {n_salts} - 1)) AS _salt"
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def flag_possible_matches(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true for all rows whose `key` is in `lookup_df` plus some false positives.

    Filtering on it keeps most unmatched rows out of the shuffle, but an exact join must follow.
    The Bloom filter has a fixed size, so a larger lookup table only raises the false positive rate.
    """
    word_index = f"xxhash64({key}) & {BLOOM_WORDS - 1} AS _word"
    mask = " | ".join(
        f"shiftleft(1L, shiftright(hash({key}), {6 * bit}) & 63)"
        for bit in range(BLOOM_BITS_PER_KEY)
    )
    bloom_filter = lookup_df.groupBy(expr(word_index)).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    return (
        df.selectExpr("*", word_index)
        .join(broadcast(bloom_filter), "_word", "left")
        .selectExpr(
            "* EXCEPT (_word, _bits)",
            f"({mask}) & ~coalesce(_bits, 0) = 0 AS {flag_col}",
        )
    )


def split_by_possible_match(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `lookup_df` and rows whose key definitely isn't."""
    flagged = flag_possible_matches(df, lookup_df, key, "_flag")
    return flagged.where("_flag").drop("_flag"), flagged.where("NOT _flag").drop(
        "_flag"
    )


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Run a left, full or anti join without shuffling rows that a Bloom filter rules out.

    Both sides are read twice, and `key` must have the same type in both.
    """
    if is_broadcastable(lookup_df) or is_broadcastable(df):
        return df.join(lookup_df, key, how)
    candidates, unmatched = split_by_possible_match(df, lookup_df, key)
    return candidates.join(lookup_df, key, how).unionByName(
        unmatched, allowMissingColumns=True
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def find_hot_keys(df: DataFrame, key_hash: str) -> list[int]:
    """Return the most frequent key hashes in a sample. They affect partitioning, never results."""
    sample = df.selectExpr(f"{key_hash} AS key").sample(KEY_SAMPLE_FRACTION, seed=0)
    repeated_keys = sample.groupBy("key").count().where("count > 1")
    return [
        row.key
        for row in repeated_keys.orderBy("count", ascending=False).head(SALTED_KEYS)
    ]
