"""Bin-pack tokenised documents into training sequences, splitting only documents longer than one sequence.

Chunks are hash-partitioned into shards of bounded size, each with the same length distribution as the corpus.
Every shard is packed by an island-model genetic algorithm whose islands run in separate tasks. After each epoch,
a shuffle migrates each island's best packing to the next island of its shard. The search uses only chunk lengths;
token ids are joined to their placements once, at the end.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.genetic import Island
from ebbline.llm.ragged import Ragged, as_lists, as_matrix, ranges
from ebbline.llm.tokenizer import Tokenizer
from ebbline.llm.words import text_slices, clean_text
from ebbline.session import get_shuffle_partitions
from ebbline.storage.scratch import keeps_only_result, materialize

_INDIVIDUAL_SCHEMA = "shard long, island int, rank int, bins int, evenness long, sizes array<int>, packing array<int>"


@dataclass(frozen=True)
class EvolutionSettings:
    # Packing shards independently wastes less than one sequence per shard, so larger shards gain little.
    shard_pieces: int = 4096
    islands: int = 4
    population: int = 6
    epochs: int = 3
    births_per_epoch: int = 60
    seed: int = 0


def chunk_documents(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise documents into chunks with `doc_id`, chunk index `piece`, `start` and `length` in tokens, and `ids`.

    `eos_id` is appended to every document, so a null or empty text yields one token. Only documents longer than
    `capacity` are split, into full chunks and a remainder. Duplicate rows each produce their own chunks.
    `doc_id` keeps its type. `ids` holds little-endian uint32 values, readable with `numpy.frombuffer`.
    """
    encode = tokenizer.encoder(docs.sparkSession)

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids = encode(batch["text"])
            tokens = np.insert(ids.values, ids.offsets[1:], eos_id).astype("<u4")
            sizes = ids.sizes + 1
            indices = ranges(np.zeros_like(sizes), -(-sizes // capacity))
            rows = np.repeat(np.arange(len(sizes)), indices.sizes)
            starts = indices.values * capacity
            chunks = Ragged.of_sizes(tokens, np.minimum(sizes[rows] - starts, capacity))
            buffers = [
                None,
                pa.py_buffer((4 * chunks.offsets).astype(np.int32)),
                pa.py_buffer(tokens),
            ]
            columns = [
                batch["doc_id"].take(rows),
                indices.values.astype(np.int32),
                starts,
                chunks.sizes,
            ]
            binary_ids = pa.Array.from_buffers(pa.binary(), len(chunks), buffers)
            yield pa.record_batch(
                [*columns, binary_ids],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", clean_text().alias("text")).mapInArrow(
        chunk_batches, schema
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, evolution: EvolutionSettings = EvolutionSettings()
) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`, preserving all input rows and columns.

    Every `length` must be between 1 and `capacity`. Chunks within a sequence are contiguous from offset 0.
    Duplicate rows are placed individually. Existing `sequence_id` and `offset` columns are overwritten.
    """
    rows = chunks.drop("sequence_id", "offset")
    indexed = materialize(
        rows.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("item")
        )
    )
    placements = _compute_placements(
        indexed.select("item", "row.length"), capacity, evolution
    )
    full = indexed.where(F.col("row.length") == capacity).selectExpr(
        "row", "item as sequence_id", "0L as offset"
    )
    partial = (
        indexed.where(F.col("row.length") < capacity)
        .join(placements, "item")
        .drop("item")
    )
    return full.unionByName(partial).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed `chunk_documents` output into `ids`, `doc_ids` and `offsets` per `sequence_id`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids_sql = "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) as ids"
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.selectExpr(
        "sequence_id", "pieces.doc_id as doc_ids", "pieces.offset as offsets", ids_sql
    )


@keeps_only_result
def _compute_placements(
    items: DataFrame, capacity: int, evolution: EvolutionSettings
) -> DataFrame:
    """Return the `offset` and `sequence_id` (the sequence's first item) of each `item` shorter than `capacity`."""
    is_valid = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    num_partial, num_invalid = items.agg(
        F.count_if(F.col("length") < capacity), F.count_if(~is_valid)
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have no length from 1 to {capacity}")
    num_shards = max(math.ceil(num_partial / evolution.shard_pieces), 1)
    by_shard = items.where(F.col("length") < capacity).groupBy(
        F.pmod(F.xxhash64("item"), F.lit(num_shards)).alias("shard")
    )
    shards = by_shard.agg(
        F.expr("sort_array(collect_list(struct(int(length) as size, item))) as listed")
    )
    shards = materialize(
        shards.selectExpr("shard", "listed.size as sizes", "listed.item as items")
    )

    islands = F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1))).alias(
        "island"
    )
    individuals = shards.select(
        "shard", islands, "sizes", F.lit(None).cast("array<int>").alias("packing")
    )
    num_partitions = min(
        num_shards * evolution.islands, get_shuffle_partitions(items.sparkSession)
    )
    for epoch in range(evolution.epochs):
        by_island = individuals.repartition(num_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        evolved = by_island.applyInArrow(
            lambda island: _run_epoch(island, capacity, evolution, epoch),
            _INDIVIDUAL_SCHEMA,
        )
        population = materialize(evolved)
        elites = population.where("rank = 0").withColumn(
            "island", (F.col("island") + 1) % evolution.islands
        )
        individuals = population.unionByName(elites)

    best = elites.groupBy("shard").agg(
        F.min_by("packing", F.struct("bins", "evenness", "island")).alias("packing")
    )
    return shards.join(best, "shard").mapInArrow(
        _decode_packings, "item long, sequence_id long, offset long"
    )


def _run_epoch(
    individuals: pa.Table, capacity: int, evolution: EvolutionSettings, epoch: int
) -> pa.Table:
    """Evolve one island for an epoch. The RNG is seeded per shard, island and epoch, so retries are deterministic."""
    shard_id = individuals["shard"][0].as_py()
    island_id = individuals["island"][0].as_py()
    sizes = individuals["sizes"][0].values.to_numpy()
    island = Island(
        sizes,
        capacity,
        np.random.default_rng([evolution.seed, shard_id, island_id, epoch]),
    )
    parents = (
        sorted(as_matrix(individuals["packing"]), key=bytes)
        if epoch
        else island.founders(evolution.population)
    )
    packings = island.evolve(parents, evolution.population, evolution.births_per_epoch)
    bins, evenness = zip(*map(island.cost, packings), strict=True)
    key_rows = individuals.take([0] * len(packings))
    return pa.table(
        {
            "shard": key_rows["shard"],
            "island": key_rows["island"],
            "rank": np.arange(len(packings), dtype=np.int32),
            "bins": pa.array(bins, pa.int32()),
            "evenness": pa.array(evenness, pa.int64()),
            "sizes": as_lists(np.tile(sizes, (len(packings), 1))),
            "packing": as_lists(np.array(packings)),
        }
    )


def _decode_packings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items, sizes, packings = (
            Ragged.from_arrow(batch[name]) for name in ("items", "sizes", "packing")
        )
        for shard in range(len(batch)):
            order = np.lexsort((-sizes[shard], packings[shard]))
            item = items[shard][order]
            size = sizes[shard][order]
            bins = packings[shard][order]
            bin_start = np.searchsorted(bins, bins)
            offsets = np.cumsum(size, dtype=np.int64) - size
            yield pa.record_batch(
                {
                    "item": item,
                    "sequence_id": item[bin_start],
                    "offset": offsets - offsets[bin_start],
                }
            )
