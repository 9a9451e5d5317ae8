"""Mixing sources to target weights by capped water-filling.

Each source gets a share of the budget proportional to its weight, unless that would exceed the maximum
number of epochs. Such sources are clamped and their excess is redistributed to the others by weight, until
every source fits. Each document is then included once per full epoch, and the fractional epoch is sampled
in seeded hash order. The plan is computed from sizes alone and joined back to the documents by source.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.sql import aliased_exprs, aliased_columns, number, quoted
from hitloom.llm.tasks import unique_column_name
from hitloom.operators.joins import lookup_join
from hitloom.operators.ordering import add_row_index
from hitloom.scratch import materialize

WORD_COUNT = r"CAST(coalesce(regexp_count(text, '[^\\x20\\x09-\\x0D]+'), 0) AS BIGINT)"

# Null-safe join key, so that null is treated as a source of its own.
_SOURCE_KEY = "coalesce(concat('+', source), '')"
# Splits the sampling hash (`lot`) into 2 ** 12 range buckets, so only one bucket per source needs sorting.
_HASH_BUCKET = "shiftright(lot, 52)"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources, in code point order with null last."""
    sources_df = materialize(
        docs.selectExpr("CAST(source AS STRING) AS source").distinct(), "sources"
    )
    weight_expr = (
        f"array({', '.join(map(number, cycle))})[int(place % {len(cycle)})] AS weight"
    )
    return add_row_index(sources_df, ["source"], "place").selectExpr(
        "source", weight_expr
    )


def mix_sources(
    docs: DataFrame,
    weights_df: DataFrame,
    size: str = WORD_COUNT,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    identity: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add to each row its source's `source_size` and `target`, and its number of `copies` in the mix.

    `weights_df` has `source` and `weight` columns. A duplicated source uses its largest weight, and a source
    without a positive weight gets no copies. Null is treated as a regular source. `size` is a SQL expression;
    null or negative values count as 0. The budget is `budget_share` of the total size. If `max_epochs` of
    every source is not enough to fill it, the mix contains `max_epochs` of each.

    Documents are never split, and a source deviates from its target by at most half a document. The sampling
    order is a hash of `seed` and the `identity` columns, so results are deterministic regardless of partitioning.
    Rows with equal values in those columns, including nulls, are sampled together as a single document.
    """
    hash_expr = f"xxhash64({seed:d}, {', '.join(map(quoted, identity))})"
    sizes_df = docs.selectExpr(
        *aliased_exprs(
            key=_SOURCE_KEY, lot=hash_expr, size=f"greatest(CAST({size} AS BIGINT), 0)"
        )
    )
    sizes_df = materialize(sizes_df, "sizes")
    weights_df = weights_df.groupBy(*aliased_columns(key=_SOURCE_KEY)).agg(
        *aliased_columns(weight="max(double(weight))")
    )
    sources_df = (
        sizes_df.groupBy("key")
        .agg(*aliased_columns(source_size="sum(size)"))
        .join(weights_df, "key", "left")
    )
    sources_df = materialize(
        sources_df.withColumn("weight", F.expr("greatest(weight, 0)")), "sources"
    )
    plan_df = materialize(
        _add_epoch_cutoffs(sizes_df, water_fill(sources_df, budget_share, max_epochs)),
        "mix",
    )

    temp_cols = {name: unique_column_name(docs, f"_{name}") for name in plan_df.columns}
    keyed_df = docs.withColumn(temp_cols["key"], F.expr(_SOURCE_KEY))
    joined_df = lookup_join(
        keyed_df,
        plan_df.withColumnsRenamed(temp_cols),
        [temp_cols["key"]],
        spread_by=hash_expr,
    )
    copies_expr = (
        f"{temp_cols['epochs']} + IF({hash_expr} <= {temp_cols['last_lot']}, 1, 0)"
    )
    output_cols = {
        "source_size": F.col(temp_cols["source_size"]),
        "target": F.col(temp_cols["target"]),
        "copies": F.expr(copies_expr),
    }
    return joined_df.withColumns(output_cols).drop(*temp_cols.values())


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times to produce the mixed dataset."""
    temp_col = unique_column_name(mixed_df, "_turn")
    return mixed_df.selectExpr(
        "*", f"explode(array_repeat(0, int(copies))) AS {temp_col}"
    ).drop(temp_col)


def water_fill(
    sources_df: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add a `target` size to each (`source_size`, `weight`) row. Scales to any number of sources.

    Each iteration runs one aggregation to find the water level, in size per unit of weight, at which the
    unclamped sources share the budget left over by the clamped ones.
    """
    cap_expr = f"{number(max_epochs)} * source_size"
    level = 0.0
    prev_clamped_count = -1
    while True:
        is_clamped = f"{cap_expr} < {number(level)} * weight"
        [[total_size, clamped_count, clamped_size, unclamped_weight]] = (
            sources_df.selectExpr(
                "sum(source_size)",
                f"count_if({is_clamped})",
                f"sum(IF({is_clamped}, {cap_expr}, 0))",
                f"sum(IF({is_clamped}, 0, weight))",
            ).collect()
        )
        if clamped_count == prev_clamped_count or not unclamped_weight:
            return sources_df.selectExpr(
                "*", f"least({cap_expr}, {number(level)} * weight) AS target"
            )
        level = max(
            level, (budget_share * total_size - clamped_size) / unclamped_weight
        )
        prev_clamped_count = clamped_count


def _add_epoch_cutoffs(sizes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Add each source's number of full `epochs`, and `last_lot`, the inclusive hash cutoff for the fractional epoch."""
    epochs_expr = "coalesce(floor(try_divide(target, source_size)), 0)"
    targets_df = targets_df.selectExpr(
        "*",
        *aliased_exprs(
            epochs=epochs_expr, rest=f"target - {epochs_expr} * source_size"
        ),
    )
    sizes_df = sizes_df.selectExpr("*", f"{_HASH_BUCKET} AS stretch")

    buckets_df = (
        sizes_df.groupBy("key", "stretch")
        .agg(*aliased_columns(size="sum(size)"))
        .join(targets_df.select("key", "rest"), "key")
    )
    remaining_expr = (
        "rest - (sum(size) OVER (PARTITION BY key ORDER BY stretch) - size) AS wanted"
    )
    cutoff_buckets_df = (
        buckets_df.selectExpr("*", remaining_expr)
        .where("wanted > 0 AND wanted <= size")
        .drop("size", "rest")
    )

    candidates = sizes_df.join(cutoff_buckets_df, ["key", "stretch"]).groupBy(
        "key", "stretch", "wanted", "lot"
    )
    midpoint_expr = "sum(size) OVER (PARTITION BY key ORDER BY lot) - size / 2"
    candidates = candidates.agg(*aliased_columns(size="sum(size)")).selectExpr(
        "key", "lot", f"{midpoint_expr} <= wanted AS is_taken"
    )
    cutoff_expr = "coalesce(max(IF(is_taken, lot, NULL)), try_subtract(min(lot), 1))"
    cutoffs_df = candidates.groupBy("key").agg(*aliased_columns(last_lot=cutoff_expr))
    return targets_df.join(cutoffs_df, "key", "left").select(
        "key", "source_size", "target", "epochs", "last_lot"
    )
