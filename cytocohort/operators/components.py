"""Connected components by random contraction (Bögeholz, Brand and Todor, 2020).

Each pass merges every node into the neighbour with the lowest random priority, eliminating a
constant fraction of the nodes. The number of passes is therefore logarithmic, even for long
chains, and each pass processes fewer edges than the previous one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cytocohort.operators.joins import lookup_join
from cytocohort.runtime.scratch import materialize, release

# Two passes with the same seed collapse a star graph of any size; reseeding would only halve it.
PASSES_PER_SEED = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in an edge list with columns `a` and `b`.

    The component ID is one of its nodes. Self-loops are ignored.
    """
    edges = _deduplicate_edges(edges)
    leaders_by_pass = []
    while edges.count():
        leaders = _choose_leaders(edges, seed=len(leaders_by_pass) // PASSES_PER_SEED)
        leaders_by_pass.append(leaders)
        contracted = _deduplicate_edges(_contract_edges(edges, leaders))
        release(edges)
        edges = contracted

    labels = leaders_by_pass.pop() if leaders_by_pass else edges
    for leaders in reversed(leaders_by_pass):
        joined = lookup_join(
            leaders,
            labels.toDF("leader", "component"),
            ["leader"],
            "left",
            spread_by="node",
        )
        expanded = materialize(
            joined.selectExpr("node", "coalesce(component, leader) AS leader")
        )
        release(labels, leaders)
        labels = expanded
    return labels.toDF("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.where("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(normalized.distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest random priority among itself and its neighbours.

    With seed 0, all priorities tie and the smallest ID is chosen, as edges often point to it already.
    """
    a, b = (
        f"struct({f'xxhash64({seed}, {endpoint})' if seed else 0} AS draw, {endpoint} AS leader)"
        for endpoint in "ab"
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({a}, {b}) AS offer"
    )
    return materialize(
        candidates.groupBy("node").agg(expr("min(offer).leader AS leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in ("ab", "ba"):
        endpoint_leaders = leaders.selectExpr(
            f"node AS {endpoint}", f"leader AS leader_{endpoint}"
        )
        edges = lookup_join(
            edges, endpoint_leaders, [endpoint], spread_by=other_endpoint
        )
    return edges.selectExpr("leader_a AS a", "leader_b AS b")
