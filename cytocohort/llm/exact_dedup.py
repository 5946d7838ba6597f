"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and sorting assigns equal blocks the same integer id, or
"name". Adjacent ids are then paired, and the pairs get ids in the same way, until each document is
reduced to one id. Ids come from comparing full values, so different texts never collide.
The text is shuffled once, in rows of bounded size; each later level has half the rows or fewer.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from cytocohort.functions.sql import exprs, let, over
from cytocohort.llm.documents import lower_ascii, stash_columns, restore_columns
from cytocohort.operators.joins import lookup_join
from cytocohort.operators.rows import union_all
from cytocohort.runtime.scratch import materialize, release

BLOCK_BYTES = 4096

# Items are hashed into this many separately sorted buckets. An id encodes a bucket and a rank.
HASH_BUCKETS = 2**20

# To avoid skew, the most frequent items in a 1-in-SAMPLING_STEP document sample get their ids from
# a separate small sort. Which items are selected doesn't affect the result.
MAX_FREQUENT_ITEMS = 256
SAMPLING_STEP = 50

NORMALIZED_TEXT = lower_ascii("coalesce(text, '')")


def mark_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return all rows and columns, with `keep_id`, `group_size` and `kept` added or replaced.

    Texts of any length are duplicates if they are identical after ASCII lowercasing; null text is
    treated as empty. Exactly one row per group is kept: the one with the largest `doc_id`, with
    ties broken arbitrarily. A null id ranks lowest. Empty input gives empty output.
    """
    return restore_columns(
        _flag_duplicates(docs, block_bytes), docs, "keep_id", "group_size", "kept"
    )


def drop_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that `mark_duplicates` keeps, with their original columns."""
    return restore_columns(_flag_duplicates(docs, block_bytes).where("kept"), docs)


def _flag_duplicates(docs: DataFrame, block_bytes: int) -> DataFrame:
    # The hash in the key only distinguishes different texts that share a `doc_id`.
    # Casting the key to its materialized type lets the join and the window below share a shuffle.
    key = "CAST(struct(doc_id, xxhash64(text)) AS struct<doc_id: bigint, variant: bigint>)"
    keyed_df = stash_columns(docs, "doc_id", "text").selectExpr("*", f"{key} AS key")
    content_ids = assign_content_ids(
        keyed_df.selectExpr("key", f"binary({NORMALIZED_TEXT}) AS content"), block_bytes
    )
    groups = materialize(
        content_ids.groupBy("identity").agg(
            *exprs("max(key) AS keeper", "sum(n_rows) AS group_size")
        )
    )
    groups_by_key = lookup_join(content_ids, groups, ["identity"], spread_by="key")
    return keyed_df.join(groups_by_key, "key").selectExpr(
        "*",
        "keeper.doc_id AS keep_id",
        f"key = keeper AND row_number() {over(['key'], ['key'])} = 1 AS kept",
    )


def assign_content_ids(contents: DataFrame, block_bytes: int) -> DataFrame:
    """Return each `key` with its `n_rows` and an `identity` that identifies its binary `content`."""
    indices = f"sequence(0, int(greatest(length(whole) - 1, 0) DIV {block_bytes}))"
    block = f"substring(whole, i * {block_bytes} + 1, {block_bytes})"
    block_array = let(
        "places", indices, f"transform(places, i -> struct(size(places), i, {block}))"
    )
    blocks = contents.selectExpr(
        "key",
        "1L AS n_rows",
        f"inline({let('whole', 'content', block_array)}) AS (width, place, item)",
    )

    levels = [_assign_item_ids(blocks)]
    max_blocks = levels[0].selectExpr("coalesce(max(width), 1)").first()[0]
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(
            _assign_item_ids(_pair_adjacent_ids(levels[-1].where("width > 1")))
        )

    # Equal contents have the same block count, so they reduce to one id at the same level.
    root_ids = union_all(
        item_ids.where("width = 1").selectExpr(
            "key", "n_rows", f"struct({level} AS level, name) AS identity"
        )
        for level, item_ids in enumerate(levels)
    )
    content_ids = materialize(
        root_ids.groupBy("key", "identity").agg(expr("sum(n_rows) AS n_rows"))
    )
    release(*levels)
    return content_ids


def _pair_adjacent_ids(item_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids, halving each document's sequence. A leftover id is paired with null."""
    left, right = (
        f"max(name) FILTER (WHERE place % 2 = {parity})" for parity in (0, 1)
    )
    return item_ids.groupBy(
        *exprs("key", "(width + 1) DIV 2 AS width", "place DIV 2 AS place")
    ).agg(
        *exprs(
            "sum(n_rows) FILTER (WHERE place % 2 = 0) AS n_rows",
            f"struct({left}, {right}) AS item",
        )
    )


def _assign_item_ids(items: DataFrame) -> DataFrame:
    """Replace each `item` with an integer id, `name`, shared only by equal items."""
    frequent_items = (
        items.where(f"xxhash64(key.doc_id) % {SAMPLING_STEP} = 0")
        .groupBy("item")
        .count()
        .where("count > 1")
        .orderBy(desc("count"), "item")
        .limit(MAX_FREQUENT_ITEMS)
        .selectExpr("item", f"-row_number() {over(order=['item'])} AS common_name")
    )
    bucketed_df = items.join(broadcast(frequent_items), "item", "left").selectExpr(
        "* EXCEPT (item)",
        "if(common_name IS NULL, item, NULL) AS rare_item",
        f"pmod(if(common_name IS NULL, xxhash64(item), xxhash64(key, place)), {HASH_BUCKETS}) AS sort",
    )
    item_id = f"coalesce(common_name, dense_rank() {over(['sort'], ['rare_item'])} * {HASH_BUCKETS}L + sort)"
    return materialize(
        bucketed_df.selectExpr("key", "n_rows", "width", "place", f"{item_id} AS name")
    )
