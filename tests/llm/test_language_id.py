from random import Random

import numpy as np

from hitloom.llm import queries
from hitloom.llm.language_id import identify_language, train_language_profiles
from hitloom.llm.suffix_automaton import PADDING, PhraseCounter, build_suffix_automaton
from tests.comparing import rows_of
from tests.llm.corpus import SYLLABLES, sort_rows, is_held_out, generate_text, read_rows


def count_phrases_brute_force(text: bytes, reference: bytes) -> int:
    count, phrase = 0, b""
    for byte in text:
        phrase += bytes([byte])
        if not count or phrase not in reference:
            count, phrase = count + 1, phrase[-1:]
    return count


def generate_labelled_rows(rows_per_language: int) -> list[tuple]:
    rng = Random(0)
    return [
        (doc_id, generate_text(rng, 80, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * rows_per_language)
    ]


def test_phrase_counts_match_brute_force():
    rng = Random(0)
    for size in (1, 2, 30, 400):
        reference = bytes(rng.choices(b"abc", k=size))
        texts = [bytes(rng.choices(b"aabbccd", k=length)) for length in range(60)] + [
            reference[:60]
        ]
        padded_batch = np.array(
            [list(text.ljust(60, bytes([PADDING]))) for text in texts], np.uint8
        ).T
        phrase_counts = PhraseCounter(build_suffix_automaton(reference)).count(
            padded_batch
        )
        assert phrase_counts.tolist() == [
            count_phrases_brute_force(text, reference) for text in texts
        ]


def test_returns_prediction_for_every_row(spark, any_corpus):
    rows = read_rows(any_corpus, "documents", "doc_id", "text", "lang")
    result = rows_of(queries.language_id(spark, any_corpus))
    expected = [
        (doc_id, is_held_out(doc_id, 4), not any(map(str.isalpha, text or "")))
        for doc_id, text, _ in rows
    ]
    assert sort_rows(
        [(doc_id, held_out, lang == "und") for doc_id, held_out, lang, _ in result]
    ) == sort_rows(expected)
    assert {lang for _, _, lang, _ in result} <= {
        "und",
        *(lang for _, _, lang in rows if lang),
    }
    assert all(
        score == 0 if lang == "und" else 0 < score <= 1 for _, _, lang, score in result
    )


def test_holdout_accuracy(spark, medium_site):
    labels = dict(read_rows(medium_site, "documents", "doc_id", "lang"))
    predictions = rows_of(
        queries.language_id(spark, medium_site).where("held_out"), "doc_id", "lang_pred"
    )
    assert np.mean([labels[doc_id] == lang for doc_id, lang in predictions]) >= 0.97


def test_prediction_uses_full_text_and_ignores_label(docs_of):
    rng = Random(1)
    profiles = train_language_profiles(docs_of(generate_labelled_rows(10)))
    mixed_text = f"{generate_text(rng, 2_000, 'aa')} {generate_text(rng, 9_000, 'bb')}"
    rows = [(1, mixed_text, "aa"), (2, generate_text(rng, 30, "cc").upper())]
    assert rows_of(
        identify_language(docs_of(rows), profiles), "doc_id", "lang_pred"
    ) == [(1, "bb"), (2, "cc")]
    assert (
        rows_of(identify_language(docs_of(rows), []), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )


def test_profiles_are_size_bounded_and_independent_of_partitioning(docs_of):
    docs_df = docs_of(generate_labelled_rows(40))
    profiles, repartitioned_profiles = (
        train_language_profiles(docs_df.repartition(num_partitions), sample_size=9)
        for num_partitions in (1, 5)
    )
    assert [profile.name for profile in profiles] == list(SYLLABLES)
    assert all(profile.reference_bytes <= 3 * 2 * 514 for profile in profiles)
    assert all(
        np.array_equal(a.transitions, b.transitions)
        for a, b in zip(profiles, repartitioned_profiles)
    )


def test_trains_profile_for_language_with_only_duplicate_rows(docs_of):
    docs_df = docs_of(
        [(None, "ka ti mo", "aa")] * 5_000
        + [(1, "sch ein", "bb"), (2, "12", "cc"), (3, "ra", None)]
    )
    profile_sizes = [
        (profile.name, profile.reference_bytes)
        for profile in train_language_profiles(docs_df, sample_size=4)
    ]
    assert profile_sizes == [("aa", len(" ka ti mo ")), ("bb", len(" sch ein "))]


def test_unseen_script_scores_low(docs_of):
    rng = Random(2)
    training_rows = [
        (doc_id, generate_text(rng, 80, lang), lang)
        for doc_id, lang in enumerate(["aa"] * 40 + ["bb"] * 4)
    ]
    latin_text = generate_text(rng, 500, "aa")
    cyrillic_text = generate_text(rng, 500, "cc")
    rows = [
        (1, latin_text),
        (2, f"{latin_text} {cyrillic_text[:200]}"),
        (3, cyrillic_text),
        (4, "数据" * 300),
    ]
    predictions = rows_of(
        identify_language(
            docs_of(rows), train_language_profiles(docs_of(training_rows))
        ),
        "doc_id",
        "score",
    )
    assert [round(score, 1) for _, score in predictions] == [1, 1, 0, 0]
