"""Byte-pair encoding and decoding with a byte-level vocabulary in the `tokenizers` JSON format.

Token ids are packed into one binary value of little-endian unsigned 32-bit integers, the format
that training code reads. There is no shuffle: the vocabulary is broadcast and each task encodes
its own partition.
"""

import json
import os
import string
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length
from tokenizers import Tokenizer

from defect_curves.llm.backtracking import BacktrackingEncoder
from defect_curves.llm.frames import (
    make_row_udf,
    cache_per_worker,
    text_or_empty,
    with_struct_fields,
)

ID_BYTES = 4
DEFAULT_VOCABULARY = "word_bpe_49k.json"

_REMEMBERED_WORDS = 650_000
_MAX_CACHED_WORD_LENGTH = 48
_END_OF_WORD = 256
_LOWERCASE_LETTERS = "".join(filter(str.islower, map(chr, range(256))))

# Byte-level vocabularies map printable bytes to themselves, and the rest to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | {
    0x100 + i: byte
    for i, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}

# Preprocessing used by lowercase vocabularies with an end-of-word suffix. It drops all whitespace.
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokenize `text`, adding `ids` and `n_tokens`. A null or empty text has no tokens.

    `vocabulary` is a local file on the driver, by default in `$TOKENIZER_DIR`. No special tokens
    are added, but those that appear literally in a text are mapped to their ids.

    Every row, including duplicates, is encoded independently and without truncation, so empty
    input produces empty output. Other columns pass through unless an output column overwrites them.
    """
    get_codec = _get_worker_codec(docs, vocabulary)

    @arrow_udf("ids binary")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([get_codec().encode(texts)], ["ids"])

    return _with_token_count(with_struct_fields(docs, encode_texts(text_or_empty())))


def decode(encoded_df: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Decode `ids` into a `decoded` column. Null is treated as empty; unknown ids are skipped."""
    get_codec = _get_worker_codec(encoded_df, vocabulary)

    def decode_ids(ids: bytes | None) -> str:
        return get_codec().decode(ids or b"")

    return encoded_df.withColumn("decoded", make_row_udf(decode_ids, "string")("ids"))


def round_trip(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Compute `decode(encode(docs))` with one Python worker per task instead of two."""
    get_codec = _get_worker_codec(docs, vocabulary)

    @arrow_udf("ids binary, decoded string")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        decoded = pa.array(map(get_codec().decode, ids.to_pylist()), pa.string())
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return _with_token_count(
        with_struct_fields(docs, encode_and_decode(text_or_empty()))
    )


class Codec:
    """Encoder and decoder for one vocabulary, with a bounded cache of short words."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        vocab = spec["model"]["vocab"]
        if model["type"] != "BPE" or "ByteLevel" not in json.dumps(
            spec["pre_tokenizer"]
        ):
            raise ValueError("Only byte-level BPE vocabularies are supported.")
        for option in ("dropout", "ignore_merges", "continuing_subword_prefix"):
            if model.get(option):
                raise ValueError(f"Vocabularies with {option} are not supported.")

        suffix = model.get("end_of_word_suffix") or ""
        self._end_shift = _END_OF_WORD if suffix else 0
        alphabet = {}
        for code_point, byte in _CODE_POINT_TO_BYTE.items():
            alphabet[chr(byte)] = vocab[chr(code_point)]
            alphabet[chr(byte + self._end_shift)] = vocab[chr(code_point) + suffix]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = (
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        )
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_tokens).items()
        }
        self._encoder = BacktrackingEncoder(max(id_to_token) + 1, alphabet, merges)

        self._special = {
            token: struct.pack("<I", token_id)
            for token, token_id in special_tokens.items()
        }
        special_pattern = "|".join(
            map(regex.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._cut_special = regex.compile(f"({special_pattern or '(?!)'})").split
        preprocessor_spec = spec | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(preprocessor_spec))
        self._normalizer = preprocessor.normalizer
        self._splitter = preprocessor.pre_tokenizer
        self._word_pieces = regex.compile(_PRE_TOKENIZER_PATTERN).findall
        self._by_words = (
            (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and spec["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and all(regex.fullmatch(r"<\S*\w\S*>", token) for token in special_tokens)
        )
        self._words, self._pieces = _BoundedCache(self._encode_word), _BoundedCache(
            self._encode_printed
        )

        # If the spec has no decoder, decoding joins the raw token strings with spaces.
        self._spaced = spec["decoder"] is None
        token_bytes = (
            self._show(id_to_token.get(token_id), special_tokens)
            for token_id in range(max(id_to_token) + 1)
        )
        self._offset_table = pa.array(token_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed ids of each text. Python handles each distinct word once per batch."""
        if not self._by_words:
            ids = (
                self._encode_any(text, self._pieces.__getitem__)
                for text in texts.to_pylist()
            )
            return pa.array(ids, pa.binary())
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        stem_ids, suffix_ids = map(
            self._encode_words, _split_off_punctuation(dict_encoded.dictionary)
        )
        ids = pc.binary_join_element_wise(stem_ids, suffix_ids, b"").take(
            dict_encoded.indices
        )
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def decode(self, ids: bytes) -> str:
        """Decode packed ids by gathering each token's bytes from a single buffer by offset."""
        token_ids = np.frombuffer(ids, "<u4")
        token_bytes = self._offset_table.take(
            token_ids[token_ids < len(self._offset_table)]
        )
        _, offsets, data = token_bytes.buffers()
        end = int(np.frombuffer(offsets, np.int64)[len(token_bytes)])
        return str(data[: end - self._spaced], "utf-8", "replace") if end else ""

    def _show(self, name: str | None, special_tokens: dict[str, int]) -> bytes:
        if name is None:
            return b""
        if self._spaced:
            return f"{name} ".encode()
        return (
            name.encode()
            if name in special_tokens
            else name.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.cast(pa.binary()).dictionary_encode()
        ids = list(
            map(
                self._words.__getitem__,
                dict_encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        return pa.array(ids, pa.binary()).take(dict_encoded.indices)

    def _encode_word(self, word: bytes) -> bytes:
        if word.isalpha() and word.islower():
            return self._encode_piece(word.decode("latin-1"))
        text = word.decode(errors="replace")
        # Within Latin-1, NFC is a no-op and all Unicode versions agree on case and character class.
        if max(text, default="") > "\xff" or "<" in text:
            return self._encode_any(text, self._encode_printed)
        pieces = self._word_pieces(text.lower())
        if pieces == [text]:
            return self._encode_piece(word.decode("latin-1"))
        return b"".join([self._words[piece.encode()] for piece in pieces])

    def _encode_any(self, text: str, encode_fn: Callable[[str], bytes]) -> bytes:
        ids = []
        for segment in self._cut_special(text):
            if segment in self._special:
                ids.append(self._special[segment])
                continue
            if self._normalizer is not None:
                segment = self._normalizer.normalize_str(segment)
            ids += (
                encode_fn(piece)
                for piece, _ in self._splitter.pre_tokenize_str(segment)
            )
        return b"".join(ids)

    def _encode_printed(self, piece: str) -> bytes:
        return self._encode_piece(piece.translate(_CODE_POINT_TO_BYTE))

    def _encode_piece(self, symbols: str) -> bytes:
        token_ids = self._encoder.encode(
            symbols[:-1] + chr(ord(symbols[-1]) + self._end_shift)
        )
        return struct.pack(f"<{len(token_ids)}I", *token_ids)


class _BoundedCache(dict):
    """Size-limited cache that computes values on a miss.

    When full, it evicts the newer half of its entries, since the older half has the frequent keys.
    """

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: bytes | str) -> bytes:
        value = self._compute(key)
        if len(key) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _REMEMBERED_WORDS:
                for _ in range(_REMEMBERED_WORDS // 2):
                    self.popitem()
            self[key] = value
        return value


def _get_worker_codec(rows: DataFrame, vocabulary: str | None) -> Callable[[], Codec]:
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    return cache_per_worker(rows.sparkSession, Codec, path.read_text(encoding="utf-8"))


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn("n_tokens", (length("ids") / ID_BYTES).cast("long"))


def _split_off_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split "Word," into "word" and ",", so that all variants of a word are encoded only once.

    Words that don't follow this pattern are returned unchanged, with an empty suffix.
    """
    lowercased = pc.ascii_lower(words)
    stems = pc.ascii_rtrim(lowercased, string.punctuation)
    suffixes = pc.utf8_ltrim(lowercased, _LOWERCASE_LETTERS)
    is_splittable = pc.equal(
        pc.add(pc.binary_length(stems), pc.binary_length(suffixes)),
        pc.binary_length(words),
    )
    return pc.if_else(is_splittable, stems, words), pc.if_else(
        is_splittable, suffixes, ""
    )
