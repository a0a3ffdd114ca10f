"""Product quantisation (Jégou, Douze and Schmid, 2011), which compresses embeddings to one byte per subvector.

Components are converted to integers, so sums are exact and codes do not depend on partitioning. Each training
iteration is one scan: tasks assign subvectors to centroids with Orchard's algorithm and emit only per-centroid sums.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbline.functions.numeric import WIDE_INTEGER
from ebbline.llm.orchard import NearestNeighbors, OrchardIndex
from ebbline.llm.ragged import Ragged
from ebbline.session import create_local_df

# Codebooks are sent to every task, so larger ones are rejected.
MAX_CODEBOOK_BYTES = 64 << 20
# Vectors are searched in chunks of about this many components to bound task memory.
_RUN_COMPONENTS = 1 << 19


@dataclass(frozen=True)
class QuantizationSettings:
    parts: int = 8
    # Number of centroids in each subspace's codebook, at most 256.
    entries: int = 16
    rounds: int = 6
    # Fixed-point scale: a component x is converted to the integer floor(scale * x).
    scale: int = 4096


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (`entries`) with shape (subspace, centroid, component), and their fixed-point `scale`.

    Fitting and encoding skip rows whose `embedding` is null or has a null or non-finite component.
    Short vectors, including empty ones, are zero-padded. Components are clipped so that a vector's squared error
    fits in 64 bits: to about +/-46,000 with 64 dimensions and the default scale.
    """

    entries: np.ndarray
    scale: int

    @classmethod
    def fit(
        cls, df: DataFrame, settings: QuantizationSettings = QuantizationSettings()
    ) -> "Codebooks":
        """Fit codebooks on all rows with Lloyd's algorithm, scanning `df` once per iteration.

        Centroids are seeded from the vectors with the smallest `vec_id`, with nulls last and ties broken by
        embedding. Rows are not deduplicated. Codebooks shrink if there are fewer rows than centroids. The combined
        subvector length is at least that of the longest vector.
        """
        if not (settings.parts > 0 and 0 < settings.entries <= 256):
            raise ValueError(
                "a code needs at least one part, and from 1 to 256 entries for each"
            )
        valid_df = df.select("vec_id", "embedding").where(_is_valid_embedding())
        sub_dim = math.ceil(
            (valid_df.agg(F.max(F.size("embedding"))).first()[0] or 0) / settings.parts
        )
        if 8 * settings.parts * settings.entries * sub_dim > MAX_CODEBOOK_BYTES:
            raise ValueError(
                f"codebooks for parts of {sub_dim} components exceed {MAX_CODEBOOK_BYTES} bytes"
            )
        seeds = (
            valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
            .limit(settings.entries)
            .toArrow()["embedding"]
        )
        codebooks = cls(
            np.zeros((settings.parts, 0, sub_dim), np.int64), settings.scale
        )
        codebooks = replace(codebooks, entries=codebooks._cut(seeds))
        for _ in range(settings.rounds if codebooks.entries.size else 0):
            codebooks = codebooks._moved_to_means(valid_df.select("embedding"))
        return codebooks

    def encode(
        self, df: DataFrame, keep_cols: Sequence[str] = ("vec_id",)
    ) -> DataFrame:
        """Return `keep_cols`, the `code` (a one-byte centroid index per subvector) and the squared `error` per row.

        Each subvector maps to its nearest centroid, with ties going to the lowest index. Components beyond the
        codebooks' total dimension are ignored.
        """
        schema = StructType(
            [
                *(df.schema[name] for name in keep_cols),
                *StructType.fromDDL("code binary, error long"),
            ]
        )

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, _, nearest in self._assigned(batches):
                codes = np.column_stack(
                    [neighbors.entry for neighbors in nearest]
                ).astype(np.uint8)
                packed = pa.Array.from_buffers(
                    pa.binary(len(nearest)), len(codes), [None, pa.py_buffer(codes)]
                )
                error = sum(neighbors.distance for neighbors in nearest)
                yield pa.record_batch(
                    [*batch.columns[:-1], packed.cast(pa.binary()), error],
                    names=schema.names,
                )

        return (
            df.where(_is_valid_embedding())
            .select(*keep_cols, "embedding")
            .mapInArrow(encode_batches, schema)
        )

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its code, in the original embedding units."""
        n_subspaces, n_centroids, sub_dim = self.entries.shape
        values = F.lit((self.entries.ravel() + 0.5) / self.scale)
        centroid_ids = (
            F.conv(F.hex(F.substring(code, i + 1, 1)), 16, 10).cast("int")
            for i in range(n_subspaces)
        )
        starts = (
            (i * n_centroids + centroid_id) * sub_dim + 1
            for i, centroid_id in enumerate(centroid_ids)
        )
        return F.concat(*[F.slice(values, start, sub_dim) for start in starts])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the codebooks to a single-row DataFrame for storage alongside their codes."""
        row = (self.scale, list(self.entries.shape), self.entries.ravel().tolist())
        return create_local_df(
            spark, [row], "scale long, shape array<int>, components array<long>"
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Codebooks":
        """Load codebooks from a DataFrame created by `to_frame`."""
        scale, shape, components = df.first()
        return cls(np.array(components, np.int64).reshape(shape), scale)

    def _moved_to_means(self, df: DataFrame) -> "Codebooks":
        """Run one Lloyd iteration, setting centroids to their floored cluster means. Empty clusters are unchanged."""
        n_subspaces, n_centroids, sub_dim = self.entries.shape

        def sum_by_centroid(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros_like(self.entries)
            counts = np.zeros((n_subspaces, n_centroids), np.int64)
            for _, subvectors, nearest in self._assigned(batches):
                for subspace, neighbors in enumerate(nearest):
                    flat_indices = neighbors.entry[:, None] * sub_dim + np.arange(
                        sub_dim
                    )
                    np.add.at(
                        sums[subspace].reshape(-1),
                        flat_indices.ravel(),
                        subvectors[subspace].ravel(),
                    )
                    counts[subspace] += np.bincount(
                        neighbors.entry, minlength=n_centroids
                    )
            sizes = counts.repeat(sub_dim)
            non_empty = np.flatnonzero(sizes)
            yield pa.record_batch(
                {
                    "cell": non_empty,
                    "total": sums.ravel()[non_empty],
                    "members": sizes[non_empty],
                }
            )

        partial_sums = df.mapInArrow(
            sum_by_centroid, "cell long, total long, members long"
        ).groupBy("cell")
        totals_df = partial_sums.agg(
            F.sum(F.col("total").cast(WIDE_INTEGER)), F.sum("members")
        )
        centroids = self.entries.copy()
        for flat_index, total, cluster_size in totals_df.collect():
            centroids.flat[flat_index] = int(total) // cluster_size
        return replace(self, entries=centroids)

    def _assigned(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[NearestNeighbors]]]:
        """Yield chunks of rows with their subvectors and nearest centroids. Vectors must be in the last column."""
        n_subspaces, _, sub_dim = self.entries.shape
        size = max(1, _RUN_COMPONENTS // (n_subspaces * sub_dim or 1))
        indexes = list(map(OrchardIndex, self.entries))
        for batch in batches:
            for start in range(0, len(batch), size):
                chunk = batch.slice(start, size)
                subvectors = self._cut(chunk.columns[-1])
                yield chunk, subvectors, [
                    index.nearest(x)
                    for index, x in zip(indexes, subvectors, strict=True)
                ]

    def _cut(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Split vectors into fixed-point subvectors with shape (subspace, vector, component)."""
        n_subspaces, _, sub_dim = self.entries.shape
        ragged = Ragged.from_arrow(vectors)
        mask = np.arange(n_subspaces * sub_dim) < ragged.sizes[:, None]
        padded = np.zeros(mask.shape)
        padded[mask] = ragged.values[
            (ragged.offsets[:-1, None] + np.arange(n_subspaces * sub_dim))[mask]
        ]
        # The search also needs int64 headroom for four times the squared error of one subvector.
        limit = (
            math.isqrt((2**63 - 2) // (4 * max(n_subspaces, 4) * sub_dim or 1))
            / self.scale
        )
        fixed_point = np.floor(padded.clip(-limit, limit) * self.scale).astype(np.int64)
        return np.ascontiguousarray(
            fixed_point.reshape(len(ragged), n_subspaces, sub_dim).transpose(1, 0, 2)
        )


def _is_valid_embedding() -> Column:
    """Check that all components are non-null and finite. Spark sorts NaN above infinity, so the max detects it."""
    is_finite = (
        "array_max(embedding) < double('inf') and array_min(embedding) > double('-inf')"
    )
    return F.expr(
        f"size(embedding) = 0 or ({is_finite} and size(array_compact(embedding)) = size(embedding))"
    )
