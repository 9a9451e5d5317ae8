from hashlib import sha256
from random import Random

import pytest

from hitloom.llm import queries
from hitloom.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.comparing import assert_matches_sql, rows_of
from tests.llm.corpus import sort_rows, generate_text, read_rows, split_words


def deduplicate_brute_force(rows: list[tuple], window: int) -> list[tuple]:
    """Return each row's ID, word count and retained words by comparing all n-grams of `window` words."""

    def extract_ngrams(doc_id, words):
        return (
            []
            if doc_id is None
            else [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        )

    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    min_doc_id_by_ngram = {}
    result = []
    for doc_id, words in tokenized_docs:
        for ngram in extract_ngrams(doc_id, words):
            min_doc_id_by_ngram[ngram] = min(
                min_doc_id_by_ngram.get(ngram, doc_id), doc_id
            )
    for doc_id, words in tokenized_docs:
        duplicate_starts = [
            i
            for i, ngram in enumerate(extract_ngrams(doc_id, words))
            if min_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        result.append(
            (
                doc_id,
                len(words),
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
    return result


def test_query_matches_brute_force(spark, any_corpus):
    expected = [
        (
            doc_id,
            word_count,
            word_count - len(retained_words),
            sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, word_count, retained_words in deduplicate_brute_force(
            read_rows(any_corpus, "documents", "doc_id", "text"), 13
        )
    ]
    assert rows_of(queries.substring_dedup(spark, any_corpus)) == sort_rows(expected)


def test_query_matches_sql(spark, small_site):
    assert_matches_sql(
        queries.substring_dedup(spark, small_site), queries.KEPT_WORDS_SQL, small_site
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_every_residue(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_single_duplicate_window_at_every_alignment_pair(docs_of):
    rows = []
    for pair_idx in range(49):
        for copy_idx, prefix_length in enumerate(divmod(pair_idx, 7)):
            unique_prefix = [
                f"own{pair_idx}-{copy_idx}-{i}" for i in range(prefix_length)
            ]
            rows.append(
                (
                    2 * pair_idx + copy_idx,
                    " ".join(
                        unique_prefix + [f"shared{pair_idx}-{i}" for i in range(13)]
                    ),
                )
            )
    removed_counts = rows_of(
        remove_repeated_passages(docs_of(rows), block_bytes=500), "doc_id", "n_removed"
    )
    assert removed_counts == [(doc_id, 13 * (doc_id % 2)) for doc_id, _ in rows]


@pytest.mark.parametrize("window", [1, 6, 14, 26])
def test_two_word_vocabulary_matches_brute_force_across_blocks(docs_of, window):
    rng = Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("ab", [1, 6], k=rng.randint(0, 90))))
        for doc_id in range(60)
    ]
    actual = rows_of(
        remove_repeated_passages(docs_of(rows), window, block_bytes=300),
        "doc_id",
        "n_words",
        "text",
    )
    assert [
        (doc_id, word_count, split_words(text)) for doc_id, word_count, text in actual
    ] == deduplicate_brute_force(rows, window)


def test_preserves_whitespace_in_retained_text(docs_of):
    passage = generate_text(Random(0), 15)
    rows = [
        (1, f" {passage}\n"),
        (2, f"Title\n\n{passage}\nThe  end"),
        (3, " ".join(passage.split()[:12])),
    ]
    assert rows_of(
        remove_repeated_passages(docs_of(rows)),
        "doc_id",
        "text",
        "removed.start",
        "removed.end",
    ) == [
        (*rows[0], [], []),
        (2, "Title\n\nThe  end", [1], [16]),
        (*rows[2], [], []),
    ]


def test_texts_are_shuffled_once(spark, small_site, capsys):
    result_df = queries.substring_dedup(spark, small_site)
    result_df.collect()
    result_df.explain()
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("FileScan") == 1
