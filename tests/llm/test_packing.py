import math
import string
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hitloom.llm import queries
from hitloom.llm.bm25 import CorpusStatistics, InvertedIndex
from hitloom.llm.neighbours import best_neighbours
from hitloom.llm.packing import assemble_sequences, pack_documents
from hitloom.llm.pair_merges import BpeMergeTable
from hitloom.llm.recent_words import WordTokenCache
from hitloom.llm.tokenizing import Encoder, get_vocabulary_path
from hitloom.sources.datasets import load
from tests.comparing import rows_of
from tests.llm.corpus import sort_rows, generate_text, read_rows


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return get_vocabulary_path(queries.PACKING_VOCABULARY)


def encode_with_reference(vocabulary: str, texts: list[str | None]) -> list[bytes]:
    encodings = Tokenizer.from_file(vocabulary).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


def encode_with_encoder(encoder: Encoder, texts: pa.Array) -> list[bytes]:
    return [
        np.frombuffer(ids, encoder.dtype).astype("<u4").tobytes()
        for ids in encoder.encode(texts).to_pylist()
    ]


def test_pieces_reconstruct_documents_and_fill_sequences(spark, any_corpus, vocabulary):
    pieces = pack_documents(
        load(spark, any_corpus, "documents"), vocabulary, 2, 512, shard_sequences=40
    ).collect()
    reconstructed = defaultdict(bytes)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        doc_key = piece.doc_id, piece.doc_tokens, piece.row_id
        assert (len(reconstructed[doc_key]), len(piece.ids)) == (
            4 * piece.start,
            4 * piece.length,
        )
        reconstructed[doc_key] += piece.ids
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and 0 < piece.length <= 512 - piece.offset
        )
        sequence_lengths[piece.sequence_id] += piece.length

    rows = read_rows(any_corpus, "documents", "doc_id", "text")
    expected = [
        (row[0], len(ids) // 4, ids)
        for row, ids in zip(
            rows, encode_with_reference(vocabulary, [row[1] for row in rows])
        )
    ]
    assert sort_rows(
        [(*doc_key[:2], ids) for doc_key, ids in reconstructed.items()]
    ) == sort_rows(expected)
    assert sequence_lengths.total() >= 0.97 * 512 * len(sequence_lengths)


def test_query_checksums(spark, small_site, vocabulary):
    doc_ids, texts = zip(*read_rows(small_site, "documents", "doc_id", "text"))
    token_ids_by_doc = dict(zip(doc_ids, encode_with_reference(vocabulary, texts)))
    pieces = rows_of(queries.retrieval_packing(spark, small_site))
    assert 4 * sum(piece[2] for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for doc_id, start, length, checksum, _, _, offset in pieces:
        assert (
            checksum
            == zlib.crc32(token_ids_by_doc[doc_id][4 * start : 4 * (start + length)])
            and offset + length <= 4096
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_on_random_text(name):
    rng = Random(0)
    fragments = [
        *"aBΣςİß1'.,é \t\n\x0b\x1c\x85\u00a0\u0301\u2003\x00😀",
        "'s",
        "the",
        " ",
        "ing",
        "<|endoftext|>",
    ]
    fragments = fragments * 20 + list(map(chr, range(0x80, 0x530)))
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(999)
    ] + ["é" * 100]
    encoder = Encoder(get_vocabulary_path(name), 2)
    encoded = [
        ids
        for start in range(0, 1_000, 50)
        for ids in encode_with_encoder(encoder, pa.array(texts)[start : start + 50])
    ]
    assert encoded == encode_with_reference(get_vocabulary_path(name), texts)


@pytest.mark.parametrize("text_type", [pa.string(), pa.large_string()])
def test_encoder_matches_reference_tokenizer_across_alphabets_and_stem_lengths(
    vocabulary, text_type
):
    rng, encoder = Random(0), Encoder(vocabulary, 2)
    letters = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
    alphabets = ["a", "ha", "etaoinshr", string.ascii_letters, "äöüßéèñçeinST", letters]
    stems = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 36)))
        for alphabet in alphabets
        for _ in range(2_000)
    ]
    vocab_stems = [
        token.removesuffix("</w>")
        for token in sorted(Tokenizer.from_file(vocabulary).get_vocab())
    ]
    texts = [
        stem + "".join(rng.choices(string.punctuation, k=rng.randint(0, 2)))
        for stem in stems + vocab_stems
    ]
    assert encoder.by_word
    for batch in (texts + letters, [], [""], [" \n"], ["?!"], ["a"]):
        assert encode_with_encoder(
            encoder, pa.array(batch, text_type)
        ) == encode_with_reference(vocabulary, batch)


def test_cached_words_skip_bpe_merges_in_later_batches(vocabulary, monkeypatch):
    encoder = Encoder(vocabulary, 2)
    texts = ["red foxes jump", "jump, foxes!"]
    original_apply = BpeMergeTable.apply
    symbol_counts = []

    def spy_apply(
        merges: BpeMergeTable, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        symbol_counts.append(len(symbols))
        return original_apply(merges, symbols, sizes)

    monkeypatch.setattr(BpeMergeTable, "apply", spy_apply)
    for _ in range(3):
        assert encode_with_encoder(encoder, pa.array(texts)) == encode_with_reference(
            vocabulary, texts
        )
    assert sum(symbol_counts) == len("red" + "foxes" + "jump")


@pytest.mark.parametrize("bits", [1, 4, 12])
def test_word_cache_handles_hash_collisions_and_shared_prefixes(bits):
    def fake_encode(words: pa.Array) -> pa.Array:
        return pa.array(
            [word.encode()[::-1] * (len(word) % 3) for word in words.to_pylist()],
            pa.binary(),
        )

    rng, cache = Random(0), WordTokenCache(bits)
    word_pool = [
        "a" * size + suffix for size in range(16) for suffix in ("", "b", "\x00", "é")
    ]
    for batch_size in [0, 1, 1, 2, 5] * 20 + [200] * 10:
        words = pa.array(["skipped", *rng.choices(word_pool, k=batch_size)])[1:]
        assert cache.encode(words, fake_encode).equals(fake_encode(words))


def test_bpe_merges_by_rank_and_breaks_ties_leftmost_first():
    token_to_id = {"a": 0, "b": 1, "ab": 2, "aa": 3, "aab": 4}
    merges = BpeMergeTable(token_to_id, [("a", "b"), ("a", "a"), ("a", "ab")])
    words = ["aaa", "", "aab", "b", "aaab", "ba"]
    merged, sizes = merges.apply(
        np.array([token_to_id[letter] for letter in "".join(words)]),
        np.array(list(map(len, words))),
    )
    assert [list(token_to_id)[token_id] for token_id in merged] == [
        "aa",
        "a",
        "aab",
        "b",
        "aa",
        "ab",
        "b",
        "a",
    ]
    assert sizes.tolist() == [2, 0, 1, 1, 2, 2]


def test_scores_match_bm25_formula():
    documents = [
        np.array(terms, np.uint16) for terms in ([0, 0, 1], [1, 2], [2, 2, 2, 3], [4])
    ]
    index = InvertedIndex(
        documents, CorpusStatistics.of(np.array([1, 2, 2, 1, 1]), 4, 10)
    )

    def compute_bm25_weight(term_frequency: int, doc_length: int) -> float:
        return (
            math.log(2)
            * term_frequency
            * 2.2
            / (term_frequency + 1.2 * (0.25 + 0.75 * doc_length / 2.5))
        )

    assert index.scores(np.array([1, 2])) == pytest.approx(
        [
            compute_bm25_weight(1, 3),
            2 * compute_bm25_weight(1, 2),
            compute_bm25_weight(3, 4),
            0,
        ]
    )
    assert index.query_for(2, 1).tolist() == [2]


def test_each_sequence_contains_a_single_topic(docs_of, vocabulary):
    rng = Random(0)
    topics = [
        "cat dog horse cow sheep",
        "red green blue yellow pink",
        "oak pine maple birch elm",
    ]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 3].split(), k=15)))
        for doc_id in range(48)
    ]
    pieces_df = pack_documents(docs_of(rows), vocabulary, 2, sequence_length=64)
    sequences = rows_of(assemble_sequences(pieces_df), "doc_ids", "ids")
    assert len(sequences) == 12
    for doc_ids, ids in sequences:
        assert len({doc_id % 3 for doc_id in doc_ids}) == 1
        assert ids == b"".join(
            encode_with_reference(vocabulary, [rows[doc_id][1] for doc_id in doc_ids])
        )


def test_large_duplicate_group_is_balanced_across_shards(docs_of, vocabulary):
    text = generate_text(Random(0), 20)
    docs_df = docs_of([(doc_id, text) for doc_id in range(600)] + [(7, text)] * 600)
    pieces_df = pack_documents(
        docs_df, vocabulary, 2, sequence_length=256, shard_sequences=25
    )
    shard_sizes = Counter(
        rows_of(pieces_df.where("start = 0"), "shiftright(sequence_id, 32)")
    ).values()
    assert len(shard_sizes) >= 8 and max(shard_sizes) < 2 * 1_200 / len(shard_sizes)


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_related_documents_are_colocated_in_the_same_shard(
    docs_of, vocabulary, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(
        "hitloom.llm.packing._BROADCAST_ROWS", broadcast_rows, raising=False
    )
    rng = Random(0)
    tokens = sorted(Tokenizer.from_file(vocabulary).get_vocab())
    words = [
        token[:-4]
        for token in tokens
        if token.endswith("</w>") and token.isascii() and token[:-4].isalpha()
    ]
    topics = [rng.sample(words, 10) for _ in range(150)]
    rows = [
        (doc_id, " ".join(2 * topics[doc_id % 150] + rng.sample(words, 20)))
        for doc_id in range(300)
    ]
    pieces_df = pack_documents(
        docs_of(rows), vocabulary, 2, sequence_length=256, shard_sequences=10
    )
    shard_by_doc = dict(
        rows_of(pieces_df.where("start = 0"), "doc_id", "shiftright(sequence_id, 32)")
    )
    assert len(shard_by_doc) == 300 and len(set(shard_by_doc.values())) >= 12
    assert sum(
        shard_by_doc[doc_id] != shard_by_doc[doc_id + 150] for doc_id in range(150)
    ) < len(set(shard_by_doc.values()))


def test_neighbour_search_coalesces_small_input_splits(
    spark, docs_of, vocabulary, configure, monkeypatch
):
    rng = Random(0)
    cores = spark.sparkContext.defaultParallelism
    file_and_partition_counts = []

    def spy_best_neighbours(texts_df, *args):
        file_and_partition_counts.append(
            (len(texts_df.inputFiles()), texts_df.rdd.getNumPartitions())
        )
        return best_neighbours(texts_df, *args)

    monkeypatch.setattr("hitloom.llm.packing.best_neighbours", spy_best_neighbours)
    configure("spark.sql.files.maxPartitionBytes", "1m")
    docs_df = docs_of([(doc_id, generate_text(rng, 20)) for doc_id in range(2 * cores)])
    repartitioned_df = docs_df.repartitionById(2 * cores, docs_df.doc_id.cast("int"))
    pieces_df = pack_documents(
        repartitioned_df, vocabulary, 2, sequence_length=64, shard_sequences=2
    )
    assert file_and_partition_counts == [(2 * cores, cores)]
    assert pieces_df.where("start = 0").count() == 2 * cores
