"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import re
import struct
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    posexplode,
    sequence,
    substring,
)
from tokenizers import Tokenizer

from martmill.llm.arrays import to_byte_buffer, from_byte_buffer
from martmill.llm.frames import with_text_columns
from martmill.llm.words import split_words

ID_BYTES = 4

_BLOCK_BYTES = 4 << 20
_WORD_CACHE_SIZE = 1_000_000
_TRAILING_PUNCTUATION = '.,;:!?)"#$%&*'
_NON_LETTER_PLACEHOLDER = " "
# Tokenizer configuration under which a word's encoding is independent of its context: it lowercases,
# splits letters from other characters with this pattern, and drops whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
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


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and return `doc_id, piece, start, length, ids`.

    Only documents longer than `max_tokens` are split, into full pieces plus a remainder. `ids` holds
    packed little-endian uint32 values. `tokenizer_path` is a `tokenizers` JSON file on the driver.

    Requires `doc_id` and `text`; other columns are ignored. Null or empty text yields only `end_id`.
    Every row produces its own pieces, even if its id is null or duplicated.
    """
    if max_tokens < 1:
        raise ValueError("A piece holds at least one token")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        # Each worker keeps its copy of the broadcast value, so the encoder's cache survives across tasks.
        worker_state = tokenizer_broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _Encoder(worker_state["definition"])
        return {"ids": worker_state["encoder"].encode(texts)}

    piece_ids = substring("ids", col("start") * ID_BYTES + 1, max_tokens * ID_BYTES)
    num_tokens = (length("ids") / ID_BYTES).cast("long")
    return (
        with_text_columns(
            docs.select("doc_id", "text"), encode, "ids binary", _BLOCK_BYTES
        )
        .select("doc_id", concat("ids", lit(_pack_ids([end_id]))).alias("ids"))
        .select("*", posexplode(sequence(lit(0), num_tokens - 1, lit(max_tokens))))
        .withColumnsRenamed({"pos": "piece", "col": "start"})
        .withColumn("ids", piece_ids)
        .select("doc_id", "piece", "start", num_tokens.alias("length"), "ids")
    )


class _Encoder:
    """Encodes blocks of texts, using a per-word cache if the tokenizer configuration allows it."""

    def __init__(self, definition: str):
        self._memory = _WordCache(Tokenizer.from_str(definition))
        config = json.loads(definition)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._by_word = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and all(re.fullmatch(r"<\S+>", token) for token in added_tokens)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._by_word:
            return pa.array(map(self._memory.encode, texts.to_pylist()), pa.binary())
        if len(self._memory) > _WORD_CACHE_SIZE:
            self._memory.clear()
        words = split_words(texts)
        word_parts = _split_trailing_punctuation(words.distinct).dictionary_encode()
        packed_ids = list(
            map(self._memory.__getitem__, np.asarray(word_parts.dictionary))
        )
        buffer, offsets = to_byte_buffer(
            pa.array(packed_ids, pa.binary()).take(word_parts.indices)
        )
        buffer, offsets = to_byte_buffer(
            from_byte_buffer(buffer, offsets[::2]).take(words.ids)
        )
        return from_byte_buffer(buffer, offsets[words.offsets])


class _WordCache(dict):
    """Lazily populated cache mapping each word to its packed token ids."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spellings = _CharNormalizationTable(tokenizer)

    def encode(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        """Encode and cache a word.

        An all-letter word is a single pre-token, so it takes a fast path straight to the model.
        """
        normalized = word.translate(self._spellings)
        if _NON_LETTER_PLACEHOLDER in normalized or not unicodedata.is_normalized(
            "NFC", word
        ):
            return self.setdefault(word, self.encode(word))
        return self.setdefault(
            word, _pack_ids([token.id for token in self._model.tokenize(normalized)])
        )


class _CharNormalizationTable(dict):
    """Maps a letter's code point to the form the tokenizer passes to its model inside a word."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def __missing__(self, code_point: int) -> str:
        padded = self._tokenizer.normalizer.normalize_str(f"a{chr(code_point)}a")
        (first, _), *rest = self._tokenizer.pre_tokenizer.pre_tokenize_str(padded)
        is_letter = chr(code_point).isalpha() and not rest
        return self.setdefault(
            code_point, first[1:-1] if is_letter else _NON_LETTER_PLACEHOLDER
        )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two strings with the same combined encoding: `Word,` into `word` and `,`.

    Only Latin letters followed by trailing punctuation are split. Any other word is left intact and
    paired with an empty string.
    """
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    # From İ on, some letters normalize to end in an accent, which merges with trailing punctuation.
    is_splittable = pc.and_(
        pc.utf8_is_alpha(stems), pc.less(pc.utf8_slice_codeunits(stems, -1), "İ")
    )
    buffer, offsets = to_byte_buffer(
        pc.if_else(is_splittable, pc.ascii_lower(words), words)
    )
    boundaries = np.repeat(offsets, 2)[1:]
    boundaries[1::2] = np.where(
        is_splittable, offsets[:-1] + pc.binary_length(stems).to_numpy(), offsets[1:]
    )
    return from_byte_buffer(buffer, boundaries).view(pa.string())


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
