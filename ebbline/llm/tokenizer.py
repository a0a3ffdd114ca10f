"""Run publicly available tokenizers inside Spark tasks."""

import hashlib
import json
import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from ebbline.llm.ragged import Ragged

# The tokenizer file is broadcast, so files above this size are rejected.
MAX_FILE_BYTES = 64 << 20
# Approximate memory limit for each Python worker's cache of token ids for recent text chunks.
MEMO_BYTES = 48 << 20
# Bump this whenever the chunking logic changes, to invalidate cached token counts.
ENCODER_VERSION = 2

_CHUNKS_PER_CALL = 1024
_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# `tokenizers` pipeline steps that never use context across the split points from `_build_safe_split_table`.
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_LOCAL_NORMALIZERS = [{"type": "NFC"}, {"type": "Lowercase"}, _COLLAPSE_WHITESPACE]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_CUT_BEFORE, _CUT_BETWEEN = 1, 2


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer definition from a `tokenizers` .json file or a SentencePiece .model file.

    Texts are encoded in full, without truncation, padding or added special tokens. Special-token strings that
    appear in a text get the library's default handling.
    """

    library: str
    definition: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Tokenizer":
        """Load the file from `folder`, which defaults to `$TOKENIZER_DIR`. Executors do not need a local copy."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _LIBRARIES or path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} is not a .json or .model file of at most {MAX_FILE_BYTES} bytes"
            )
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """A hash of everything that can affect token ids: the file, the library version and the `Encoder` version."""
        versions = f"{self.library} {version(self.library)} {ENCODER_VERSION} "
        return hashlib.sha256(versions.encode() + self.definition).hexdigest()

    @property
    def ignores_spacing(self) -> bool:
        """Whether every run of whitespace is known to produce the same token ids as a single space."""
        config = self._config()
        return _supports_chunked_encoding(
            config
        ) and _COLLAPSE_WHITESPACE in _get_pipeline_steps(
            config["normalizer"], "normalizers"
        )

    def encoder(self, spark: SparkSession) -> Callable[[pa.Array], Ragged]:
        """Return a function that maps texts to token ids in Spark tasks. The tokenizer is built once per worker."""
        broadcast_state = spark.sparkContext.broadcast(
            {"file": (self.library, self.definition)}
        )

        def encode(texts: pa.Array) -> Ragged:
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = Encoder(
                    Tokenizer(*broadcast_state.value["file"])
                )
            return broadcast_state.value["encoder"].encode(texts)

        return encode

    def _config(self) -> dict | None:
        return json.loads(self.definition) if self.library == "tokenizers" else None


class Encoder:
    """A caching encoder that matches the library's token ids exactly but calls it only for uncached text chunks.

    For tokenizers known to pre-tokenize into words, a chunk is roughly one word, so nearly all chunks are
    duplicates. For any other tokenizer, a chunk is an entire text.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._cuts = _build_safe_split_table(tokenizer._config())
        self._library = _load_batch_encoder(tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the uint32 token ids of each text."""
        chunk_indices, unique_chunks = self._split(texts)
        cache_indices = self._learn(unique_chunks)
        return chunk_indices.expand(self._ids.take(cache_indices))

    def _split(self, texts: pa.Array) -> tuple[Ragged, pa.Array]:
        """Split texts into dictionary-encoded chunks. Return each text's chunk indices and the dictionary."""
        texts = texts.cast(pa.large_string())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        split_types = self._cuts.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[offsets] = True
        # Ignore byte pairs that span two texts.
        split_types[is_split[1:-1]] = 0
        is_split[1:-1] |= split_types == _CUT_BETWEEN
        is_split[:-2] |= split_types == _CUT_BEFORE
        split_points = np.flatnonzero(is_split)
        chunks = pa.LargeStringArray.from_buffers(
            len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
        )
        encoded = chunks.dictionary_encode()
        return Ragged(
            encoded.indices.to_numpy(), np.searchsorted(split_points, offsets)
        ), encoded.dictionary.cast(pa.string())

    def _learn(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct `chunks`, encoding and caching any that are missing."""
        if (
            self._chunks.nbytes + self._ids.values.nbytes + self._ids.offsets.nbytes
            > MEMO_BYTES
        ):
            self._forget()
        matches = pc.index_in(self._chunks, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        if len(misses):
            batches = (
                misses[start : start + _CHUNKS_PER_CALL]
                for start in range(0, len(misses), _CHUNKS_PER_CALL)
            )
            new_ids = Ragged.from_arrow(
                pa.concat_arrays(
                    [self._library(batch.to_pylist()) for batch in batches]
                )
            )
            # Grow the cache in place. Copying it for each batch of texts would double the worker's memory usage.
            _extend(self._ids.offsets, new_ids.offsets[1:] + len(self._ids.values))
            _extend(self._ids.values, new_ids.values)
            self._chunks = pa.chunked_array([*self._chunks.chunks, misses])
        return cache_indices

    def _forget(self) -> None:
        self._chunks = pa.chunked_array([], pa.string())
        self._ids = Ragged(np.zeros(0, np.uint32), np.zeros(1, np.int32))


def _extend(array: np.ndarray, values: np.ndarray) -> None:
    """Append `values` to `array` in place. The array must not have any views."""
    size = len(array)
    array.resize(size + len(values), refcheck=False)
    array[size:] = values


def _load_batch_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], pa.ListArray]:
    """Return a batch encoding function backed by the library. It is single-threaded, as a Spark task has one core."""
    if tokenizer.library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=tokenizer.definition, num_threads=1
        )
        return lambda texts: pa.array(processor.encode(texts), pa.list_(pa.uint32()))

    model = tokenizers.Tokenizer.from_buffer(tokenizer.definition)
    model.no_truncation()
    model.no_padding()

    def encode(texts: list[str]) -> pa.ListArray:
        # Elements of a pre-tokenized input are encoded independently but share one result object.
        encoding = model.encode(texts, is_pretokenized=True, add_special_tokens=False)
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(texts))
        return Ragged.of_sizes(np.array(encoding.ids, np.uint32), sizes).to_arrow()

    return encode


def _build_safe_split_table(config: dict | None) -> np.ndarray:
    """Build a lookup table of the byte pairs that a text can be split before or between without changing its ids.

    The supported pre-tokenizer patterns always start a new word at the last whitespace before a visible character,
    and at punctuation that follows a letter. Special tokens are extracted first, so any whitespace before one is
    treated as trailing whitespace and must not be split.
    """
    split_table = np.zeros((256, 256), np.uint8)
    if _supports_chunked_encoding(config):
        visible_bytes = [
            byte for byte in range(0x21, 0x100) if byte not in _WHITESPACE_LEAD_BYTES
        ]
        split_table[np.ix_(list(string.whitespace.encode()), visible_bytes)] = (
            _CUT_BEFORE
        )
        split_table[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = _CUT_BETWEEN
        for token in config["added_tokens"]:
            token_bytes = list(token["content"].encode())
            split_table[token_bytes[:-1], token_bytes[1:]] = 0
            split_table[list(string.whitespace.encode()), token_bytes[0]] = 0
    return split_table


def _supports_chunked_encoding(config: dict | None) -> bool:
    if config is None or config["model"].get("dropout"):
        return False
    match _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            has_supported_pretokenizer = True
        case [split, {"type": "ByteLevel", "add_prefix_space": False}]:
            has_supported_pretokenizer = split == _WORD_SPLIT
        case _:
            has_supported_pretokenizer = False
    context_flags = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        has_supported_pretokenizer
        and all(
            step in _LOCAL_NORMALIZERS
            for step in _get_pipeline_steps(config["normalizer"], "normalizers")
        )
        and not any(
            token[flag] for token in config["added_tokens"] for flag in context_flags
        )
        and not any(
            set(token["content"]) & set(string.whitespace)
            for token in config["added_tokens"]
        )
    )


def _get_pipeline_steps(step: dict | None, members: str) -> list[dict]:
    return [] if step is None else step.get(members, [step])
