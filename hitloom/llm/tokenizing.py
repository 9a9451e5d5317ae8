"""Encode texts as token ids using a `tokenizers` vocabulary file."""

import json
import os
import string
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hitloom.llm.arrays import sizes_to_offsets
from hitloom.llm.pair_merges import BpeMergeTable
from hitloom.llm.recent_words import WordTokenCache

_MAX_STEM_LENGTH = 32
# The Latin, Greek and Cyrillic letters, none of which combine with each other.
_LETTERS = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]
_PROBE_TEXT = " One twofold,\tthree's  4\n\nfive \u0301six Größe!? ÉTÉ. Слово;\r\n"


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


class Encoder:
    """Tokenizes texts and appends `eos_id` to each. The vocabulary is embedded, so executors need no file.

    If the tokenizer uses an end-of-word suffix and drops whitespace, a text's ids are the concatenated ids of
    its words, and `by_word` is true. Each distinct word is then encoded once per call, unless it is cached
    from an earlier call, so an encoder is not thread-safe. Most words are a stem of letters with optional trailing
    punctuation. Stems use vectorized BPE merges, which produce the same ids as the library several times faster;
    everything else falls back to the library.
    """

    def __init__(self, path: str, eos_id: int):
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_count = max(eos_id, *self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype(np.uint16 if self.id_count <= 1 << 16 else np.uint32)
        self._end = np.array([eos_id], self.dtype).tobytes()

        model = json.loads(self._tokenizer.to_str())["model"]
        self.by_word = False
        is_plain_bpe = not any(
            map(model.get, ("continuing_subword_prefix", "dropout", "ignore_merges"))
        )
        if model.get("end_of_word_suffix") and is_plain_bpe:
            self._stems = _StemEncoder(self._tokenizer, model, self.dtype)
            self._recent = WordTokenCache()
            added_tokens = (
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
            probe = pa.array(
                [
                    " ".join(
                        [
                            _PROBE_TEXT,
                            *added_tokens,
                            *(f"word{char}" for char in string.punctuation),
                        ]
                    )
                ]
            )
            self.by_word = self._encode_by_word(probe).equals(self._encode_whole(probe))

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each text as the raw bytes of a `dtype` array."""
        encode = self._encode_by_word if self.by_word else self._encode_whole
        return pc.binary_join_element_wise(encode(texts), self._end, b"")

    def _encode_whole(self, texts: pa.Array) -> pa.BinaryArray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, self.dtype).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.BinaryArray:
        words = pc.ascii_split_whitespace(texts)
        ids = self._recent.encode(
            words.values, partial(_encode_distinct, self._encode_words)
        )
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        stems = pc.ascii_rtrim(words, string.punctuation)
        suffixes = pc.utf8_ltrim(words, self._stems.letters)
        word_sizes, stem_sizes, suffix_sizes = (
            pc.binary_length(array).to_numpy() for array in (words, stems, suffixes)
        )
        has_stem = (stem_sizes + suffix_sizes == word_sizes) & (
            stem_sizes <= _MAX_STEM_LENGTH
        )
        stem_ids = _encode_distinct(
            self._stems.encode, pc.utf8_lower(pc.if_else(has_stem, stems, ""))
        )
        fallback_ids = _encode_distinct(
            self._encode_whole, pc.if_else(has_stem, suffixes, words)
        )
        return pc.binary_join_element_wise(stem_ids, fallback_ids, b"")


class _StemEncoder:
    """Encodes runs of `letters`, the letters that the tokenizer maps to one symbol per byte of their lowercase form."""

    def __init__(self, tokenizer: Tokenizer, model: dict, dtype: np.dtype):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self._merges = BpeMergeTable(vocab, model["merges"])
        self._dtype = dtype

        lowercase_map, byte_to_symbol = (
            dict(zip(_LETTERS, pc.utf8_lower(pa.array(_LETTERS)).to_pylist())),
            {},
        )
        for letter in lowercase_map.values():
            symbols = "".join(_pre_tokenize(tokenizer, letter))
            if len(symbols) == len(letter.encode()) and all(
                char in vocab and char + suffix in vocab for char in symbols
            ):
                byte_to_symbol = dict(zip(letter.encode(), symbols)) | byte_to_symbol
        self.letters = "".join(
            letter
            for letter, lower in lowercase_map.items()
            if list(map(list, _pre_tokenize(tokenizer, letter)))
            == [list(map(byte_to_symbol.get, lower.encode()))]
        )
        self._inner_ids, self._last_ids = np.zeros((2, 256), np.int32)
        for byte, symbol in byte_to_symbol.items():
            self._inner_ids[byte], self._last_ids[byte] = (
                vocab[symbol],
                vocab[symbol + suffix],
            )

    def encode(self, stems: pa.Array) -> pa.BinaryArray:
        """Return the token ids of `stems`, which must already be lowercase."""
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(stems)], stems.cast(pa.binary())), b""
        )[0]
        data = np.frombuffer(joined.as_py(), np.uint8)
        sizes = pc.binary_length(stems).to_numpy()
        symbols = self._inner_ids[data]
        last_idx = np.cumsum(sizes)[sizes > 0] - 1
        symbols[last_idx] = self._last_ids[data[last_idx]]
        ids, sizes = self._merges.apply(symbols, sizes)
        buffers = sizes_to_offsets(sizes * self._dtype.itemsize).astype(
            np.int32
        ), ids.astype(self._dtype)
        return pa.Array.from_buffers(
            pa.binary(), len(stems), [None, *map(pa.py_buffer, buffers)]
        )


def _encode_distinct(
    encode: Callable[[pa.Array], pa.BinaryArray], texts: pa.Array
) -> pa.BinaryArray:
    distinct = texts.dictionary_encode()
    return encode(distinct.dictionary).take(distinct.indices)


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    text = normalizer.normalize_str(text) if normalizer else text
    return (
        [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        if pre_tokenizer
        else [text]
    )
