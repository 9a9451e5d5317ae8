from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from hitloom.llm import queries
from hitloom.llm.mixing import mix_sources, explode_copies, water_fill
from tests.comparing import rows_of
from tests.llm.corpus import sort_rows, read_rows, split_words


def compute_expected_targets(source_sizes: Counter) -> dict:
    sources = [source for [source] in sort_rows([(source,) for source in source_sizes])]
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets, remaining_budget = {}, source_sizes.total()
    while capped_sources := [
        s
        for s, weight in weights.items()
        if remaining_budget * weight / sum(weights.values()) > 3 * source_sizes[s]
    ]:
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets | {
        source: remaining_budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def test_source_mix_matches_reference_water_filling(spark, any_corpus):
    rows = read_rows(any_corpus, "documents", "doc_id", "text", "source")
    rows, source_sizes = [
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    ], Counter()
    for _, size, source in rows:
        source_sizes[source] += size
    mix_df = queries.source_mix(spark, any_corpus)
    result = rows_of(
        mix_df, "doc_id", "size", "source", "source_size", "target", "taken"
    )
    assert [row[:4] for row in result] == sort_rows(
        [(*row, source_sizes[row[2]]) for row in rows]
    )

    for source, expected_target in compute_expected_targets(source_sizes).items():
        source_rows, size_by_doc_id = [
            row for row in result if row[2] == source
        ], Counter()
        for doc_id, size, _, _, actual_target, sampled_size in source_rows:
            assert actual_target == pytest.approx(expected_target) and sampled_size in (
                0,
                size,
                2 * size,
                3 * size,
            )
            size_by_doc_id[doc_id] += size
        assert (
            abs(sum(row[5] for row in source_rows) - expected_target)
            <= max(size_by_doc_id.values()) / 2
        )


@pytest.mark.parametrize(
    ("budget_share", "targets"),
    [
        (1, [0, 20, 600, 0, 690]),
        (0.01, [0, 13.1 / 3, 13.1 / 3, 0, 13.1 / 3]),
        (5, [0, 20, 600, 0, 1200]),
    ],
)
def test_water_fill_redistributes_excess_from_capped_sources(
    spark, budget_share, targets
):
    sources_df = spark.createDataFrame(
        pa.table({"source_size": [0, 10, 300, 400, 600], "weight": [1.0, 1, 1, 0, 1]})
    )
    allocations = rows_of(
        water_fill(sources_df, budget_share, max_epochs=2), "source_size", "target"
    )
    assert [target for _, target in allocations] == pytest.approx(targets)


def test_upsampling_depends_on_seed_not_partitioning(spark, no_broadcasts):
    rng = Random(0)
    sources = rng.choices(["hot", "cold", "unlisted"], [8, 1, 1], k=9_000)
    doc_sizes = [rng.randint(1, 50) for _ in sources]
    docs_df = spark.createDataFrame(
        pa.table({"doc_id": range(9_000), "source": sources, "words": doc_sizes})
    )
    weights_df = spark.createDataFrame(
        pa.table({"source": ["hot", "cold"], "weight": [5, 1]})
    )

    def collect_mixed_rows(num_partitions: int, seed: int) -> list[tuple]:
        mix_df = mix_sources(
            docs_df.repartition(num_partitions), weights_df, "words", seed=seed
        )
        return rows_of(explode_copies(mix_df), "doc_id", "source", "words")

    rows = collect_mixed_rows(2, seed=1)
    assert rows == collect_mixed_rows(5, seed=1) != collect_mixed_rows(2, seed=2)
    for name, expected_share, expected_copy_counts in (
        ("hot", 5 / 6, {1, 2}),
        ("cold", 1 / 6, {1, 2}),
        ("unlisted", 0, set()),
    ):
        assert (
            abs(
                sum(size for _, source, size in rows if source == name)
                - expected_share * sum(doc_sizes)
            )
            <= 25
        )
        assert (
            set(
                Counter(doc_id for doc_id, source, _ in rows if source == name).values()
            )
            == expected_copy_counts
        )
