"""An exact Jaccard similarity self-join on word shingles, using signature trees.

Identical sets are deduplicated to one representative before the join. Sets are assigned to
candidate buckets called *hubs* (`shingles.py`), and each hub is split into blocks of bounded size.
A *tile* is a pair of blocks from the same hub; a task finds its similar pairs (edges) by traversing
the blocks' signature trees (`signature_tree.py`). Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cytocohort.functions.sql import exprs, over
from cytocohort.llm.batches import limit_arrow_batch_size
from cytocohort.llm.documents import (
    select_typed_columns,
    stash_columns,
    restore_columns,
)
from cytocohort.llm.shingles import (
    SimilarityConfig,
    find_candidate_hubs,
    profile_shingle_sets,
)
from cytocohort.llm.signature_tree import join_similar_sets, build_signatures
from cytocohort.operators.components import connected_components
from cytocohort.operators.joins import flag_possible_matches, lookup_join
from cytocohort.operators.rows import union_all
from cytocohort.operators.running import add_running_totals
from cytocohort.runtime.scratch import materialize, release

# Target total weight per block. A set's weight is its text size in bytes plus a fixed overhead,
# which bounds both the memory use and the number of pairs per tile.
BLOCK_WEIGHT = 2**21
SET_WEIGHT = 2**13


def find_similarity_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's lowest id).

    Each text is represented by the set of all its shingles after ASCII lowercasing; a text shorter
    than the shingle length forms one shingle. Null or wordless texts have no shingles and match
    nothing. Rows that share an id are treated as one document that can match on any of their
    texts. Rows with a null id match nothing and have a null component. Other columns are ignored,
    and empty input produces empty output.
    """
    corpus = _Corpus.of(docs, similarity, block_weight)
    return corpus.profiles.join(_find_components(corpus), "doc_id", "left").selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(component_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Keep rows whose id is null or the lowest in its group (see `find_similarity_groups`).

    Rows with the same id and text are deduplicated. All input columns are preserved.
    """
    corpus = _Corpus.of(docs, similarity, block_weight)
    duplicates = _find_components(corpus).where("doc_id > component_id")
    row_number_expr = (
        f"row_number() {over(['doc_id', 'xxhash64(text)'], ['doc_id'])} AS copy_no"
    )
    retained = stash_columns(docs, "doc_id", "text").join(duplicates, "doc_id", "anti")
    return restore_columns(
        retained.selectExpr("*", row_number_expr).where("copy_no = 1"), docs
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets and a duplicate-to-representative mapping.

    The first DataFrame holds the `jaccard` similarity of representatives `a` and `b`, with `a < b`.
    The second maps each `doc_id` with a duplicate set to its `representative`. The number of pairs
    is quadratic in the size of a near-duplicate group; `find_similarity_groups` connects such a
    group without enumerating them all.
    """
    corpus = _Corpus.of(docs, similarity, block_weight)
    tiles = corpus.open_tiles(corpus.members.selectExpr("*", "false AS settled"))
    pairs = corpus.traverse(
        tiles, _build_edge_table, "a bigint, b bigint, jaccard double"
    )
    return pairs.where("a < b").distinct(), corpus.copies


@dataclass(frozen=True)
class _Corpus:
    """The input `docs`, their shingle set `profiles`, duplicate sets (`copies`) and hub `members`.

    A member's `max_partner` is the size of the largest set it can match, given how many of its
    shingles are unique to it. A hub's `anchor` is the member with the highest `max_partner / size`.
    """

    similarity: SimilarityConfig
    block_weight: int
    docs: DataFrame
    profiles: DataFrame
    copies: DataFrame
    members: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, similarity: SimilarityConfig, block_weight: int
    ) -> "_Corpus":
        docs = select_typed_columns(limit_arrow_batch_size(docs), "doc_id", "text")
        profiles = materialize(profile_shingle_sets(docs, similarity))
        eligible = profiles.where("size > 0 AND doc_id IS NOT NULL")
        distinct_sets = materialize(
            eligible.groupBy("digest", "size", "probed", "skippable").agg(
                *exprs(
                    "min(doc_id) AS representative",
                    "count(*) AS n_rows",
                    f"min_by(n_bytes, doc_id) + {SET_WEIGHT} AS weight",
                )
            )
        )
        duplicates = (
            lookup_join(
                eligible,
                distinct_sets.where("n_rows > 1"),
                ["digest"],
                spread_by="doc_id",
            )
            .where("doc_id > representative")
            .select("doc_id", "representative")
        )
        members = _get_hub_members(
            find_candidate_hubs(docs, profiles, similarity),
            distinct_sets,
            similarity.percent,
            block_weight,
        )
        return cls(similarity, block_weight, docs, profiles, duplicates, members)

    def anchored_tiles(self) -> DataFrame:
        """Pair each block with itself, replicating the hub's anchor into every block."""
        block_expr = "array(pmod(xxhash64(doc_id), n_blocks))"
        return self.members.selectExpr(
            "doc_id",
            "hub",
            f"explode(if(doc_id = anchor, sequence(0, n_blocks - 1), {block_expr})) AS tile",
            "true AS is_left",
            "true AS is_right",
            "doc_id = anchor OR n_blocks = 1 AS settled",
        )

    def open_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles from block pairs that pass the size filter and aren't both `settled`."""
        ranked = members.selectExpr(
            *("hub", "settled", "doc_id", "size", "max_partner", "weight"),
            "if(settled, size, max_partner) AS rank",
        ).distinct()
        order_by = ["rank", "doc_id", "size", "max_partner", "weight"]
        block_expr = f"struct(settled, (weight_so_far - weight) DIV {self.block_weight} AS number)"
        blocks = materialize(
            add_running_totals(
                ranked, ["hub", "settled"], order_by, ["weight"]
            ).selectExpr(
                "hub", "doc_id", "size", "max_partner", f"{block_expr} AS block"
            )
        )
        bounds = blocks.groupBy("hub", "block").agg(
            *exprs("min(size)", "max(max_partner)")
        )
        left, right = (
            bounds.toDF("hub", side, f"{side}_size", f"{side}_room") for side in "ab"
        )
        tile_blocks = (
            left.where("NOT a.settled")
            .join(right, "hub")
            .where("a <= b AND a_size <= b_room AND b_size <= a_room")
            .selectExpr(
                "hub",
                "struct(a, b) AS tile",
                "explode(array_distinct(array(a, b))) block",
            )
        )
        return blocks.join(tile_blocks, ["hub", "block"]).selectExpr(
            *("doc_id", "hub", "tile", "block.settled"),
            *("block = tile.a AS is_left", "block = tile.b AS is_right"),
        )

    def traverse(
        self,
        tiles: DataFrame,
        tile_fn: Callable[[pa.Table, SimilarityConfig], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `tile_fn` to each tile. Rows carry texts, which are smaller than shingle sets."""
        similarity = self.similarity
        candidates = flag_possible_matches(
            self.docs, tiles, "doc_id", "is_wanted"
        ).where("is_wanted")
        texts = candidates.select("doc_id", "text").repartition("doc_id").distinct()
        grouped = tiles.join(texts, "doc_id").groupBy("hub", "tile")
        return grouped.applyInArrow(lambda tile: tile_fn(tile, similarity), schema)


def _get_hub_members(
    candidate_hubs: DataFrame,
    distinct_sets: DataFrame,
    threshold_pct: int,
    block_weight: int,
) -> DataFrame:
    assignments = materialize(
        candidate_hubs.join(
            distinct_sets.withColumnRenamed("representative", "doc_id"), "doc_id"
        )
        .selectExpr("*", "size - probed + n_shared AS max_overlap")
        .where(
            f"100 * max_overlap >= {threshold_pct} * size AND n_up_to_hub > skippable"
        )
        .selectExpr(
            *("hub", "doc_id", "size", "weight"),
            f"max_overlap * {100 + threshold_pct} DIV {threshold_pct} - size AS max_partner",
        )
    )
    hubs = materialize(
        assignments.groupBy("hub")
        .agg(
            *exprs(
                "count(*) AS n_members",
                f"ceil(sum(weight) / {block_weight}) AS n_blocks",
                "max(struct(max_partner / size, doc_id)).doc_id AS anchor",
            )
        )
        .where("n_members > 1")
    )
    members = materialize(lookup_join(assignments, hubs, ["hub"], spread_by="doc_id"))
    release(assignments, hubs)
    return members


def _find_components(corpus: _Corpus) -> DataFrame:
    """Return the `component_id` of each `doc_id` that has at least one edge.

    Members connected to their hub's anchor within their own block are *settled*: they already
    share a component. Only unsettled members are compared against other blocks, so the cost of a
    large near-duplicate group scales with its size and unsettled members, not its edge count.
    """
    schema = "hub bigint, doc_id bigint, root bigint, settled boolean"
    forests = [
        materialize(
            corpus.traverse(corpus.anchored_tiles(), _build_spanning_forest, schema)
        )
    ]
    unsettled = forests[0].where("NOT settled").select("hub", "doc_id", "settled")
    if unsettled.count():
        pending_members = corpus.members.join(
            unsettled.select("hub").distinct(), "hub", "semi"
        )
        members = pending_members.join(unsettled, ["hub", "doc_id"], "left").fillna(
            True, "settled"
        )
        forests.append(
            corpus.traverse(corpus.open_tiles(members), _build_spanning_forest, schema)
        )

    edges = [corpus.copies, *(forest.select("doc_id", "root") for forest in forests)]
    labels = connected_components(union_all(df.toDF("a", "b") for df in edges))
    release(corpus.members, forests[0])
    min_ids = materialize(
        labels.groupBy("component").agg(*exprs("min(node) AS component_id"))
    )
    components = lookup_join(labels, min_ids, ["component"], spread_by="node")
    return components.selectExpr("node AS doc_id", "component_id")


def _find_tile_edges(
    tile: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the endpoint row indices and Jaccard similarity of each edge in a tile."""
    rows, shingles = similarity.sets(tile["text"].combine_chunks())
    sizes = np.bincount(rows, minlength=len(tile))
    nonempty = sizes > 0
    sides = (
        np.flatnonzero(tile[side].to_numpy() & nonempty)
        for side in ("is_left", "is_right")
    )
    a, b, overlaps = join_similar_sets(
        build_signatures(shingles, sizes), sizes, *sides, similarity.percent
    )
    return a, b, overlaps / (sizes[a] + sizes[b] - overlaps)


def _build_edge_table(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    a, b, jaccard = _find_tile_edges(tile, similarity)
    endpoints = tile["doc_id"].to_numpy()[np.stack([a, b])]
    return pa.table(
        {"a": endpoints.min(axis=0), "b": endpoints.max(axis=0), "jaccard": jaccard}
    )


def _build_spanning_forest(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Label each document with the lowest id in its connected component within the tile.

    A document is marked `settled` if any member of that component is settled.
    """
    ids, nodes = np.unique(tile["doc_id"].to_numpy(), return_inverse=True)
    a, b = (nodes[rows] for rows in _find_tile_edges(tile, similarity)[:2])
    roots = np.arange(len(ids))
    while (roots[a] != roots[b]).any():
        np.minimum.at(roots, a, roots[b])
        np.minimum.at(roots, b, roots[a])
        roots = roots[roots]
    settled = np.isin(roots, roots[nodes[tile["settled"].to_numpy()]])
    hub = tile["hub"][: len(ids)]
    return pa.table({"hub": hub, "doc_id": ids, "root": ids[roots], "settled": settled})
