"""Iterative graph algorithms. Intermediate results go to shared storage, so recovering from executor loss is cheap.

Functions that run on executors are nested so that Spark serializes them by value, which means executors
do not need this package installed.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hitloom.functions.sql import aliased_exprs, aliased_columns, number, quoted
from hitloom.operators.joins import (
    lookup_join,
    replicate_by_salt,
    add_salt,
    salt_count_expr,
)
from hitloom.scratch import cached, checkpoint, materialize
from hitloom.session import get_shuffle_partitions

NO_PARENT = -1

# Virtual node for the PageRank base score. Real node names are prefixed, so they cannot collide with it.
_BASE_NODE = "''"
_LINKS_PER_TASK = 25_000
_EDGES_PER_TASK = 250_000
_ITERATIONS_PER_CHECKPOINT = 4


def connected_components(edges_df: DataFrame, batches_per_chunk: int = 50) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`, identified by a member node.

    Each iteration finds local components in chunks of at most `batches_per_chunk` Arrow batches. A node that
    appears in several chunks links their roots, and those links form the next, much smaller graph.
    Roots are chosen at random, so even a long chain converges in a logarithmic number of iterations. Put the
    higher-degree endpoint in `a`. The edges are scanned more than once, so they should be materialized.
    """
    levels, edge_count = [], edges_df.count()
    for iteration in count():
        roots_df = _find_local_components(
            edges_df, 1 + edge_count // _EDGES_PER_TASK, iteration, batches_per_chunk
        )
        # A node has at most one row per chunk, regardless of its degree.
        node_window = "OVER (PARTITION BY node ORDER BY root)"
        window_exprs = aliased_exprs(
            component=f"first(root) {node_window}", place=f"row_number() {node_window}"
        )
        level_df = materialize(roots_df.selectExpr("*", *window_exprs), "components")
        levels.append(level_df.where("place = 1").select("node", "component"))
        root_links_df = level_df.where("root != component")
        if not (edge_count := root_links_df.count()):
            break
        edges_df = root_links_df.selectExpr("component AS a", "root AS b").distinct()

    components_df = levels.pop()
    for level_df in reversed(levels):
        mapping_df = components_df.selectExpr(
            "node AS component", "component AS merged"
        )
        joined_df = lookup_join(level_df, mapping_df, ["component"], spread_by="node")
        components_df = materialize(
            joined_df.selectExpr("node", "coalesce(merged, component) AS component"),
            "components",
        )
    return components_df


def _find_local_components(
    edges_df: DataFrame, num_partitions: int, seed: int, batches_per_chunk: int
) -> DataFrame:
    """For each chunk of edges, return every `node` and the `root` of its component within that chunk."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            # Index the nodes in hash order, so the lowest index in a component is a random member.
            endpoints = pa.concat_arrays(
                [batch[endpoint] for endpoint in "ab" for batch in chunk]
            ).dictionary_encode()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[endpoints.indices] = np.concatenate(
                [batch[f"lot_{endpoint}"] for endpoint in "ab" for batch in chunk]
            )
            hash_order = np.argsort(hashes)
            nodes = endpoints.dictionary.take(hash_order)
            a, b = np.argsort(hash_order)[endpoints.indices].reshape(2, -1)

            # Union-find: attach each edge's higher root to the lower one, compress paths, and repeat.
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch({"node": nodes, "root": nodes.take(root)})

    # Coalesce because small chunks barely contract the graph and would need many more iterations.
    sorted_df = edges_df.orderBy("a", "b").coalesce(num_partitions)
    hashed_df = sorted_df.selectExpr(
        "a",
        "b",
        *(f"xxhash64({endpoint}, {seed}) AS lot_{endpoint}" for endpoint in "ab"),
    )
    node_type = edges_df.schema["a"].dataType.simpleString()
    return hashed_df.mapInArrow(find_roots, f"node {node_type}, root {node_type}")


def page_rank(
    links_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from links (`source`, `target`, `probability`) with string node IDs.

    Each source's probabilities must sum to 1. A score is the sum of incoming contributions plus a base score,
    an equal share of the remaining rank, so scores sum to 1 even with dangling nodes.
    """
    endpoint_exprs = aliased_exprs(
        node="concat('+', source)", target="concat('+', target)"
    )
    links_df = checkpoint(
        links_df.selectExpr(
            *endpoint_exprs, f"{number(damping)} * probability AS weight"
        )
    )
    nodes_df = checkpoint(
        links_df.selectExpr("explode(array(node, target)) AS node").distinct()
    )
    node_count = nodes_df.count()
    if node_count == 0:
        return nodes_df.selectExpr("node", "0D AS score")
    uniform_score = number(1 / node_count)

    # Model the base score as a virtual node: it contributes along every link and is reduced by a share of
    # the total flow. Each iteration is then a single join and sum, with no global total to collect in between.
    weights_df = links_df.unionByName(
        links_df.groupBy("target").agg(
            *aliased_columns(node=_BASE_NODE, weight="sum(weight)")
        )
    )
    weights_df = weights_df.unionByName(
        weights_df.groupBy("node").agg(
            *aliased_columns(
                target=_BASE_NODE, weight=f"-sum(weight) * {uniform_score}"
            )
        )
    )
    flows_df = _run_power_iteration(checkpoint(weights_df), uniform_score, iterations)

    [[base_score]] = flows_df.where(f"node = {_BASE_NODE}").select("flow").collect()
    score_exprs = aliased_exprs(
        node="substr(node, 2)", score=f"{number(base_score)} + coalesce(flow, 0)"
    )
    return nodes_df.join(flows_df, "node", "left").selectExpr(*score_exprs)


def _run_power_iteration(
    weights_df: DataFrame, uniform_score: str, iterations: int
) -> DataFrame:
    """Repeatedly multiply by the weight matrix. The weights are shuffled once, with hot nodes salted to avoid skew."""
    spark = weights_df.sparkSession
    salt_count = salt_count_expr(weights_df, ["node"])
    num_partitions = min(
        1 + weights_df.count() // _LINKS_PER_TASK, get_shuffle_partitions(spark)
    )
    partitioned_df = add_salt(weights_df, salt_count, "target").repartition(
        num_partitions, "node", "_salt"
    )
    flows_df = spark.sql(f"SELECT {_BASE_NODE} AS node, {uniform_score} AS flow")
    with cached(partitioned_df.sortWithinPartitions("node", "_salt")) as partitioned_df:
        for iteration in range(1, iterations + 1):
            flows_df = (
                partitioned_df.join(
                    replicate_by_salt(flows_df, salt_count).hint("merge"),
                    ["node", "_salt"],
                )
                .groupBy(*aliased_columns(node="target"))
                .agg(
                    *aliased_columns(
                        flow=f"sum(flow * weight) + IF(target = {_BASE_NODE}, {uniform_score}, 0)"
                    )
                )
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                flows_df = checkpoint(flows_df)
    return flows_df


def trace_to_roots(forest_df: DataFrame, chunk_size: int = 20_000) -> DataFrame:
    """Add each row's `root_seq` and its `depth` below that root.

    Rows must have a `seq`, a unique zero-based `position`, and a `parent` holding the parent's position or NO_PARENT.
    Chains are first resolved within chunks of adjacent positions. Only chains that cross a chunk
    boundary need joins, and pointer jumping doubles the distance covered with each join.
    """

    def trace_within_chunk(chunk: pa.Table) -> pa.Table:
        # Resolve each row to `local_root`, its highest ancestor in the chunk. That ancestor's parent becomes `_next`.
        chunk = chunk.sort_by("position")
        position = chunk["position"].to_numpy()
        parent = chunk["parent"].to_numpy()
        parent_in_chunk = np.isin(parent, position)
        local_root = np.where(
            parent_in_chunk, np.searchsorted(position, parent), np.arange(len(position))
        )
        depth = parent_in_chunk.astype(np.int64)
        while (local_root != local_root[local_root]).any():
            depth = depth + depth[local_root]
            local_root = local_root[local_root]
        return (
            chunk.append_column("root_seq", chunk["seq"].take(local_root))
            .append_column("depth", pa.array(depth + (parent[local_root] != NO_PARENT)))
            .append_column("_next", pa.array(parent[local_root]))
        )

    schema = f"{forest_df.schema.toNullable().toDDL()}, _chunk BIGINT, root_seq BIGINT, depth BIGINT, _next BIGINT"
    chunks = forest_df.selectExpr(
        "*", f"position div {chunk_size:d} AS _chunk"
    ).groupBy("_chunk")
    traced_df = materialize(
        chunks.applyInArrow(trace_within_chunk, schema).drop("_chunk"), "chains"
    )

    # Entry points are the rows where chains enter a chunk. There are few of them, so resolve them first.
    is_unresolved = f"_next != {NO_PARENT}"
    entry_positions_df = checkpoint(
        traced_df.where(is_unresolved).selectExpr("_next AS position").distinct()
    )
    entry_points_df = materialize(
        lookup_join(traced_df, entry_positions_df, ["position"], "inner"), "relays"
    )
    while not entry_points_df.where(is_unresolved).isEmpty():
        entry_points_df = materialize(
            _jump_pointers(entry_points_df, entry_points_df), "relays"
        )
    return (
        traced_df.where(f"NOT {is_unresolved}")
        .union(_jump_pointers(traced_df.where(is_unresolved), entry_points_df))
        .drop("_next")
    )


def _jump_pointers(df: DataFrame, entry_points_df: DataFrame) -> DataFrame:
    """Extend each row's chain with the chain of the entry point that its `_next` refers to."""
    next_hop_df = entry_points_df.selectExpr(
        *aliased_exprs(_root="root_seq", _depth="depth", _beyond="_next"),
        "position AS _next",
    )
    update_exprs = {
        "root_seq": "coalesce(_root, root_seq)",
        "depth": "depth + coalesce(_depth, 0)",
        "_next": "coalesce(_beyond, _next)",
    }
    select_exprs = aliased_exprs(
        **{name: update_exprs.get(name, quoted(name)) for name in df.columns}
    )
    return lookup_join(df, next_hop_df, ["_next"]).selectExpr(*select_exprs)
