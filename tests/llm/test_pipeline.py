from collections import Counter
from random import Random

import corpus_pipeline
from hitloom.scratch import materialize
from hitloom.sources.datasets import load
from tests.comparing import rows_of
from tests.llm.corpus import generate_text


def test_each_stage_processes_previous_stage_output(spark, awkward_corpus):
    docs_df = load(spark, awkward_corpus, "documents")
    stage_outputs = []
    input_rows = rows_of(docs_df, *corpus_pipeline.COLUMNS)
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, awkward_corpus), name)
        stage_outputs.append(docs_df)
    assert all(df.columns == list(corpus_pipeline.COLUMNS) for df in stage_outputs[:-1])
    identified, deduplicated, redacted, mixed = map(rows_of, stage_outputs[:-1])

    assert identified == [
        row for row in input_rows if any(map(str.isalpha, row[1] or ""))
    ]
    assert deduplicated == [row for row in identified if row[0] != 106]
    [(doc_id, text, _, _, n_chars)] = set(redacted) - set(deduplicated)
    assert (doc_id, n_chars, len(redacted)) == (110, len(text), len(deduplicated))
    assert text.endswith("😀 [EMAIL] or [PHONE] from [IP]")
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 3
    assert rows_of(stage_outputs[-1].where("start = 0"), "doc_id") == [
        row[:1] for row in mixed
    ]


def test_downstream_stages_accept_raw_input(spark, awkward_corpus):
    docs_df = load(spark, awkward_corpus, "documents")
    input_rows = rows_of(docs_df, *corpus_pipeline.COLUMNS)
    redacted = rows_of(corpus_pipeline.redact(spark, docs_df, awkward_corpus))
    assert [row for row in redacted if row[0] != 110] == [
        row for row in input_rows if row[0] != 110
    ]
    mixed_counts = Counter(rows_of(corpus_pipeline.mix(spark, docs_df, awkward_corpus)))
    assert mixed_counts and all(
        count <= 3 * input_rows.count(row) for row, count in mixed_counts.items()
    )


def test_keeps_unlabelled_rows_unless_script_is_unknown(spark, docs_of):
    rng = Random(0)
    rows = [
        (doc_id, generate_text(rng, 80, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 10)
    ]
    docs_df = docs_of(
        [
            *rows,
            (20, generate_text(rng, 80, "bb"), None),
            (21, generate_text(rng, 80, "cc"), None),
        ]
    )
    filtered_df = corpus_pipeline.keep_identified_languages(spark, docs_df, "")
    assert rows_of(filtered_df, "doc_id") == [(doc_id,) for doc_id in range(21)]


def test_removes_near_duplicates(spark, docs_of):
    text = generate_text(Random(0), 5_000)
    docs_df = docs_of(
        [(3, text), (2, f"{text.upper()} mo"), (1, generate_text(Random(1), 5_000))]
    )
    assert rows_of(
        corpus_pipeline.keep_one_of_each_group(spark, docs_df, ""), "doc_id"
    ) == [(1,), (2,)]


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
