"""Byte-pair encoding (BPE) and decoding of full texts.

Texts are split into chunks at whitespace and looked up in a per-worker cache. Cache misses are split into words and
encoded in one batch by `MergeTable`, which applies merges between guaranteed token boundaries.
"""

import hashlib
import json
import os
import re
from collections.abc import Callable, Collection, Sequence
from functools import cached_property
from itertools import filterfalse, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from tokenizers import Tokenizer

from parcelback.llm.batches import broadcast_model, map_column
from parcelback.llm.bpe_merges import CHAR_TO_BYTE, MergeTable
from parcelback.llm.columns import column, null_to_empty

# Split before the whitespace that follows a word. No supported normalizer or pre-tokenizer looks across that boundary.
_CHUNK_PATTERN = re.compile(rb"(?s).*?[!-~](?=[ \n])|.+")
# A full cache uses about 100 MB per worker.
_CHUNK_CACHE_SIZE = 600_000
_MAX_CACHED_BYTES = 48


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class Codec:
    """Byte-level BPE tokenizer that loads a `tokenizers` JSON file and produces the same ids as that library.

    Supports vocabularies that use an end-of-word suffix and drop whitespace, and those that preserve every byte.
    The library is used only for normalization and pre-tokenization, which depend on its Unicode tables. Special token
    strings in the input are encoded as those tokens; none are added, and there is no truncation or padding.
    """

    def __init__(self, path: str) -> None:
        content = Path(path).read_bytes()
        config = json.loads(content)
        tokenizer = Tokenizer.from_buffer(content)
        model = config["model"]
        self.version = f"{Path(path).stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        self.word_end = model.get("end_of_word_suffix") or ""
        self.decodes_bytes = config["decoder"] is not None
        self._check_supported(config)
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.ids: dict[str, int] = model["vocab"]
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})".encode()
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.table = MergeTable(self.ids, merges, self.word_end)
        self._cache = {
            token.encode(): np.int32(token_id).tobytes()
            for token, token_id in self.special.items()
        }

    def _check_supported(self, config: dict) -> None:
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
        model_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        token_options = ("single_word", "lstrip", "rstrip")
        if (
            model["type"] != "BPE"
            or any(map(model.get, model_options))
            or any(
                token[option]
                for token in config["added_tokens"]
                for option in token_options
            )
            or last_step.get("type") != "ByteLevel"
            or last_step["add_prefix_space"]
            or (not self.word_end and last_step is not pre_tokenizer)
            or (self.decodes_bytes and config["decoder"]["type"] != "ByteLevel")
        ):
            raise ValueError(f"{self.version} is not a plain byte-level BPE vocabulary")

    def _chunks(self, text: bytes) -> list[bytes]:
        """Split a text into chunks that can be encoded independently. Each special token is its own chunk."""
        split = bytes.split if self.word_end else _CHUNK_PATTERN.findall
        chunks = []
        for i, segment in enumerate(self.special_pattern.split(text)):
            chunks += [segment] if i % 2 else split(segment)
        return chunks

    def _words(self, chunk: bytes) -> list[str]:
        text = chunk.decode()
        # Fast path: a chunk containing only a-z is already a single normalized word.
        if chunk.isalpha() and chunk.islower():
            return [text]
        normalized = (
            text if self.normalizer is None else self.normalizer.normalize_str(text)
        )
        return [word for word, _ in self.pre_tokenizer.pre_tokenize_str(normalized)]

    def _learn(self, chunks: Collection[bytes]) -> None:
        """Encode new chunks and cache their packed token ids."""
        words, chunk_offsets = [], [0]
        for chunk_words in map(self._words, chunks):
            words += chunk_words
            chunk_offsets.append(chunk_offsets[-1] + sum(map(len, chunk_words)))
        ids, token_offsets = self.table.encode(words)
        packed = ids.astype(np.int32).tobytes()
        packed_offsets = 4 * np.searchsorted(token_offsets, chunk_offsets)
        self._cache.update(
            zip(
                chunks,
                [packed[start:end] for start, end in pairwise(packed_offsets.tolist())],
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. `texts` must not contain nulls."""
        cache = self._cache
        chunked_texts = list(
            map(self._chunks, texts.cast(pa.large_binary()).to_pylist())
        )
        cache_misses = {
            chunk
            for chunks in chunked_texts
            for chunk in filterfalse(cache.__contains__, chunks)
        }
        self._learn(cache_misses)
        packed = [b"".join(map(cache.__getitem__, chunks)) for chunks in chunked_texts]
        for chunk in cache_misses:
            if len(chunk) > _MAX_CACHED_BYTES:
                del cache[chunk]
        # Frequent chunks tend to be cached early, so evict the newest entries when the cache is full.
        for _ in range(
            len(cache) - 3 * _CHUNK_CACHE_SIZE // 4
            if len(cache) > _CHUNK_CACHE_SIZE
            else 0
        ):
            cache.popitem()
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.frombuffer(b"".join(packed), np.int32)
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        id_to_bytes = {
            token_id: (
                bytes(map(CHAR_TO_BYTE.get, token))
                if self.decodes_bytes
                else token.encode()
            )
            for token, token_id in self.ids.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special.items()
        }
        return pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        )

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of token ids to text. If the vocabulary has no decoder, join its tokens with spaces."""
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        tokens = pa.ListArray.from_arrays(
            offsets, self._spellings.take(ids.flatten()), mask=ids.is_null()
        )
        joined = pc.binary_join(tokens, b"" if self.decodes_bytes else b" ").to_pylist()
        return [
            None if text is None else text.decode(errors="replace") for text in joined
        ]


def _map_with_codec(
    df: DataFrame,
    value: Column,
    codec: Codec,
    kernel: Callable,
    output_ddl: str,
    keep: Sequence[str] | None,
) -> DataFrame:
    broadcast_codec = broadcast_model(df.sparkSession, codec)
    return map_column(
        df,
        value,
        lambda values: kernel(broadcast_codec.value, values),
        output_ddl,
        keep,
    )


def encode(
    docs: DataFrame,
    codec: Codec,
    *,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `token_ids` for each full text, encoding rows independently. Null or empty text gives an empty array."""
    return _map_with_codec(
        docs,
        null_to_empty(text),
        codec,
        lambda bpe, texts: [bpe.encode(texts)],
        "token_ids array<int>",
        keep,
    )


def decode(
    df: DataFrame,
    codec: Codec,
    *,
    ids: str = "token_ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the `decoded` text, or null if the id array is or contains null. Out-of-vocabulary ids raise an error."""
    return _map_with_codec(
        df,
        column(ids),
        codec,
        lambda bpe, id_lists: [bpe.decode(id_lists)],
        "decoded string",
        keep,
    )


def round_trip(
    docs: DataFrame,
    codec: Codec,
    *,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Run `encode` and then `decode` in a single pass to show each text as a model will see it."""

    def encode_decode(bpe: Codec, texts: pa.Array) -> list:
        ids = bpe.encode(texts)
        return [ids, bpe.decode(ids)]

    return _map_with_codec(
        docs,
        null_to_empty(text),
        codec,
        encode_decode,
        "token_ids array<int>, decoded string",
        keep,
    )
