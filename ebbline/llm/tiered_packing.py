"""Pack documents into context windows of several sizes and group the sequences into balanced training steps.

Short documents waste attention compute in long windows, and a step takes as long as its slowest device. Following
hierarchical balance packing (Yao et al., 2025), each document is assigned to the smallest context size that fits
it, and each step contains only sequences of the same size and similar cost.

Tokens are packed in the task that encodes them, one bounded pool at a time, which avoids shuffling them. Only each
task's single partially filled window is shuffled, to be repacked with those from other tasks.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numeric import WIDE_INTEGER
from ebbline.llm.ragged import Ragged
from ebbline.llm.tiers import Window, pack_windows
from ebbline.llm.tokenizer import Tokenizer
from ebbline.llm.words import text_slices, clean_text
from ebbline.operators.joins import union_by_name
from ebbline.operators.ranking import with_position
from ebbline.storage.scratch import materialize

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_UNPACKED_COLUMNS = ("doc_id", "start", "doc_tokens", "ids")
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class TierSettings:
    # Context sizes in ascending order. Each must divide the largest.
    windows: tuple[int, ...] = (128, 512, 2048)
    # Number of devices. Each device's token budget per step equals the largest window size.
    devices: int = 8
    # Approximate number of tokens a task packs at a time. A larger pool fills more gaps without splitting documents.
    pool_tokens: int = 1 << 22

    def __post_init__(self):
        is_ascending = (
            list(self.windows) == sorted(set(self.windows))
            and min(self.windows, default=0) > 0
        )
        if not is_ascending or any(
            self.windows[-1] % window for window in self.windows
        ):
            raise ValueError(
                f"windows must be positive and ascending, and divide the longest: {self.windows}"
            )
        if self.devices < 1 or self.pool_tokens < 2 * self.windows[-1]:
            raise ValueError(
                "packing needs a device, and a pool of at least two of the longest windows"
            )


def pack_in_tiers(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    tiers: TierSettings = TierSettings(),
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `window` size, `n_tokens`, `ids`, `pieces` and attention `cost`.

    Each document is encoded as its token ids followed by `eos_id`, so a null or empty text yields one token. Every
    token belongs to exactly one chunk in `pieces` (`doc_id`, `start`, `length`, `doc_tokens`, `offset`). At most one
    sequence is partially filled. `ids` holds little-endian uint32 values, and `cost` is the sum of squared chunk
    lengths.

    `doc_id` may be null or of any type. Duplicate rows are each packed, and other columns are ignored. Which
    documents share a sequence depends on the input partitioning; shuffle them first to mix sources.
    """
    encode = tokenizer.encoder(docs.sparkSession)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids = encode(batch["text"])
            ids_with_eos = Ragged.of_sizes(
                np.insert(ids.values, ids.offsets[1:], eos_id), ids.sizes + 1
            )
            columns = [
                batch["doc_id"],
                np.zeros_like(ids_with_eos.sizes),
                ids_with_eos.sizes,
                _as_binary(ids_with_eos),
            ]
            yield pa.record_batch(columns, names=_UNPACKED_COLUMNS)

    def repack(chunks: pa.Table) -> pa.Table:
        sorted_chunks = chunks.sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        )
        return pa.Table.from_batches(
            _build_sequence_batches(
                *_plan_pool_windows(sorted_chunks.to_batches(), tiers)
            )
        )

    numeric_fields = ", ".join(f"{name}: long" for name in _CHUNK_FIELDS[1:])
    chunk_type = f"struct<doc_id: {docs.schema['doc_id'].dataType.simpleString()}, {numeric_fields}>"
    schema = (
        f"window long, n_tokens long, cost long, pieces array<{chunk_type}>, ids binary"
    )
    texts = docs.select("doc_id", clean_text().alias("text"))
    packed = texts.mapInArrow(
        lambda batches: _pack_pools(tiers, encode_batches(batches)), schema
    )

    full_dfs = []
    next_id = 0
    is_partial = F.col("n_tokens") < F.col("window")
    while True:
        sequences = materialize(
            packed.select(
                (F.monotonically_increasing_id() + next_id).alias("sequence_id"), "*"
            )
        )
        agg_exprs = (
            F.count_if(is_partial),
            F.sum(F.when(is_partial, F.col("n_tokens"))),
            F.max("sequence_id") + 1,
        )
        n_partial, n_partial_tokens, next_id = sequences.agg(*agg_exprs).first()
        if n_partial <= 1:
            return union_by_name(*full_dfs, sequences)
        full_dfs.append(sequences.where(~is_partial))
        pool_id = F.pmod(
            F.xxhash64("sequence_id"),
            F.lit(math.ceil(n_partial_tokens / tiers.pool_tokens)),
        )
        packed = (
            explode_chunks(sequences.where(is_partial))
            .withColumn("pool", pool_id)
            .groupBy("pool")
            .applyInArrow(repack, schema)
        )


def explode_chunks(sequences: DataFrame) -> DataFrame:
    """Explode `pack_in_tiers` output into one row per chunk, with its own `ids`, `sequence_id` and `window`."""
    chunk_token_ids = F.expr(
        f"substring(ids, int(offset * {_TOKEN_ID_DTYPE.itemsize} + 1), int(length * {_TOKEN_ID_DTYPE.itemsize}))"
    )
    return sequences.select(
        F.inline("pieces"), "sequence_id", "window", "ids"
    ).withColumn("ids", chunk_token_ids)


def balance_steps(
    sequences: DataFrame, tiers: TierSettings = TierSettings()
) -> DataFrame:
    """Assign each `sequence_id` from `pack_in_tiers` to a zero-based training `step` and a `device`.

    Each step takes sequences of one window size that are adjacent by cost, with ties broken by id, and distributes
    them across devices in snake order. At most one step per size is not full. Steps of all sizes and costs are
    interleaved.
    """
    max_window = tiers.windows[-1]
    n_devices = tiers.devices
    step_offsets, n_steps = dict.fromkeys(tiers.windows, 0), 0
    for window, n_sequences in sorted(sequences.groupBy("window").count().collect()):
        step_offsets[window] = n_steps
        n_steps += math.ceil(n_sequences * window / (n_devices * max_window))
    step_offset_map = F.create_map(*map(F.lit, chain(*step_offsets.items())))
    # A coprime stride near the golden section visits every step once and spreads adjacent steps evenly over the run.
    stride = next(
        candidate
        for candidate in count(round(n_steps * 0.618))
        if math.gcd(candidate, n_steps) == 1
    )

    ranked = with_position(
        sequences.select("sequence_id", "window", "cost"),
        ["window"],
        ["cost", "sequence_id"],
    )
    step_rank = step_offset_map[F.col("window")] + F.expr(
        f"(position - 1) * window div {n_devices * max_window}"
    )
    step = (step_rank.cast(WIDE_INTEGER) * stride % max(n_steps, 1)).cast("long")
    cycle_position = (F.col("position") - 1) % (2 * n_devices)
    device = F.least(cycle_position, 2 * n_devices - 1 - cycle_position).cast("int")
    return ranked.select("sequence_id", step.alias("step"), device.alias("device"))


def _pack_pools(
    tiers: TierSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack one task's batches into sequences, carrying each pool's last, possibly partial, window into the next."""
    pool, n_tokens = [], 0
    for batch in batches:
        if n_tokens >= tiers.pool_tokens:
            rows, (*windows, last_window) = _plan_pool_windows(pool, tiers)
            yield from _build_sequence_batches(rows, windows)
            pool = [_gather_chunks(rows, [last_window])[0].select(_UNPACKED_COLUMNS)]
            n_tokens = 0
        pool.append(batch)
        n_tokens += (
            pc.sum(pc.binary_length(batch["ids"])).as_py() // _TOKEN_ID_DTYPE.itemsize
        )
    if pool:
        yield from _build_sequence_batches(*_plan_pool_windows(pool, tiers))


def _plan_pool_windows(
    pool: list[pa.RecordBatch], tiers: TierSettings
) -> tuple[pa.RecordBatch, list[Window]]:
    columns = [
        pa.concat_arrays([batch[name].cast(pool[-1][name].type) for batch in pool])
        for name in _UNPACKED_COLUMNS
    ]
    rows = pa.record_batch(columns, names=_UNPACKED_COLUMNS)
    return rows, list(
        pack_windows(_from_binary(rows["ids"]).sizes.tolist(), tiers.windows)
    )


def _gather_chunks(
    rows: pa.RecordBatch, windows: list[Window]
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the chunks of `windows` in order, along with their concatenated token ids."""
    chunks = [chunk for window in windows for chunk in window.pieces]
    ids = _from_binary(rows["ids"])
    row_indices, offsets, lengths = np.array(chunks, np.int64).T.copy()
    starts = ids.offsets[row_indices] + offsets
    flat_ids = np.concatenate(
        [
            ids.values[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ]
    )
    columns = {name: rows[name].take(row_indices) for name in ("doc_id", "doc_tokens")}
    columns |= {
        "start": rows["start"].to_numpy()[row_indices] + offsets,
        "length": lengths,
    }
    return (
        pa.record_batch(
            {**columns, "ids": _as_binary(Ragged.of_sizes(flat_ids, lengths))}
        ),
        flat_ids,
    )


def _build_sequence_batches(
    rows: pa.RecordBatch, windows: list[Window]
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(windows), _WINDOWS_PER_BATCH):
        batch_windows = windows[start : start + _WINDOWS_PER_BATCH]
        chunks, ids = _gather_chunks(rows, batch_windows)
        lengths = Ragged.of_sizes(
            chunks["length"].to_numpy(),
            [len(window.pieces) for window in batch_windows],
        )
        tokens = Ragged.of_sizes(ids, lengths.reduce(np.add))
        offsets = (
            np.cumsum(lengths.values)
            - lengths.values
            - np.repeat(tokens.offsets[:-1], lengths.sizes)
        )
        chunk_structs = (
            chunks.append_column("offset", pa.array(offsets))
            .select(_CHUNK_FIELDS)
            .to_struct_array()
        )
        yield pa.record_batch(
            {
                "window": [window.size for window in batch_windows],
                "n_tokens": tokens.sizes,
                "cost": lengths.holding(lengths.values**2).reduce(np.add),
                "pieces": lengths.holding(chunk_structs).to_arrow(),
                "ids": _as_binary(tokens),
            }
        )


def _as_binary(ids: Ragged) -> pa.Array:
    offsets = (ids.offsets * _TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    data = ids.values.astype(_TOKEN_ID_DTYPE, copy=False)
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _from_binary(binary_ids: pa.Array) -> Ragged:
    _, byte_offsets, data = binary_ids.cast(pa.large_binary()).buffers()
    token_offsets = (
        np.frombuffer(byte_offsets, np.int64, len(binary_ids) + 1)
        // _TOKEN_ID_DTYPE.itemsize
    )
    return Ragged(
        np.frombuffer(data, _TOKEN_ID_DTYPE, token_offsets[-1]), token_offsets
    )
