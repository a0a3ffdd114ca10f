"""Design matrix encoding: numeric features, followed by one 0/1 indicator per level of each category.

A row has at most one indicator set per category, so the matrix stores only that indicator's index (its slot). Rows
are encoded by joining a `FeatureTable`, which supports any cardinality. It is collected to the driver, as a
`FeatureLayout`, only when a model needs it.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators.joins import join_lookup, measure_size_bytes
from ebbline.operators.ranking import with_position
from ebbline.session import create_local_df
from ebbline.storage.scratch import materialize

# Models keep per-feature state and send it to every task. This limit does not apply to encoding alone.
MAX_FEATURES = 1_000_000
# Up to this many levels are indexed on the driver, which saves a few small jobs.
FEW_LEVELS = 1000
# A constant zero feature that has no effect on any model. Added by `FeatureLayout.encode`.
CONSTANT_COLUMN = "always_zero"


def slot_column(category: str) -> str:
    """Return the name of a category's slot column, such as `city_slot` for `city_id`."""
    return f"{category.rsplit('_', 1)[0]}_slot"


def _count_levels(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    string_values = F.array(*[F.col(name).cast("string") for name in categories])
    return (
        df.select(F.posexplode(string_values).alias("index", "level"))
        .dropna()
        .groupBy("index", "level")
        .count()
    )


def index_category_levels(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Return one row per category and level, with its indicator `name`, zero-based `slot` and row count."""
    counts = _count_levels(df, categories)
    category = F.lit(list(categories))[F.col("index")]
    return with_position(counts, [], ["index", "level"]).select(
        category.alias("category"),
        "level",
        F.concat_ws("_", category, "level").alias("name"),
        (F.col("position") - 1).cast("int").alias("slot"),
        F.col("count").alias("n_rows"),
    )


@dataclass(frozen=True)
class FeatureTable:
    """A DataFrame-backed index of `width` features: `numbers`, then one indicator per level of `categories`.

    `frame` has one row per feature: its zero-based `position`, `feature` name, and nullable `category` and `level`.
    """

    numbers: tuple[str, ...]
    categories: tuple[str, ...]
    width: int
    frame: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, numbers: Sequence[str], categories: Sequence[str]
    ) -> "FeatureTable":
        """Build the feature table from the levels in `df`, ordered as in `index_category_levels`."""
        base_layout = FeatureLayout(tuple(numbers), tuple(categories))
        level_rows = sorted(
            _count_levels(df, categories).drop("count").head(FEW_LEVELS + 1)
        )
        if len(level_rows) <= FEW_LEVELS:
            layout = replace(
                base_layout,
                levels=tuple((categories[index], level) for index, level in level_rows),
            )
            return layout.to_table(df.sparkSession)
        levels = materialize(index_category_levels(df, categories))
        indicators = levels.select(
            F.col("slot") + len(numbers), "name", "category", "level"
        )
        frame = base_layout.to_frame(df.sparkSession).union(indicators)
        return cls(
            base_layout.numbers,
            base_layout.categories,
            len(numbers) + levels.count(),
            frame,
        )

    @classmethod
    def from_frame(cls, frame: DataFrame) -> "FeatureTable":
        numbers = tuple(
            row.feature for row in sorted(frame.where("category is null").collect())
        )
        return cls(
            numbers,
            tuple(frame.schema["category"].metadata["categories"]),
            frame.count(),
            frame,
        )

    @property
    def slot_columns(self) -> list[str]:
        return [slot_column(category) for category in self.categories]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add a slot column per category. Unseen levels get a null slot, which sets no indicator."""
        # Share one lookup table across all categories, so that Spark broadcasts it once if it is small.
        slot = (F.col("position") - len(self.numbers)).alias("_slot")
        slot_lookup = self.frame.select(
            F.concat_ws("=", "category", "level").alias("_level"), slot
        )
        lookup_bytes = measure_size_bytes(self.frame)
        for category in self.categories:
            keyed = df.withColumn(
                "_level",
                F.concat(F.lit(f"{category}="), F.col(category).cast("string")),
            )
            joined = join_lookup(keyed, slot_lookup, ["_level"], "left", lookup_bytes)
            df = joined.drop("_level").withColumnRenamed("_slot", slot_column(category))
        return (
            df.withColumn(CONSTANT_COLUMN, F.lit(0.0))
            if CONSTANT_COLUMN in self.numbers
            else df
        )


@dataclass(frozen=True)
class FeatureLayout:
    """A model's ordered features: `numbers`, then one indicator per (category, level) pair in `levels`."""

    numbers: tuple[str, ...]
    categories: tuple[str, ...] = ()
    levels: tuple[tuple[str, str], ...] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, numbers: Sequence[str], categories: Sequence[str]
    ) -> "FeatureLayout":
        """Run `FeatureTable.fit` and collect the result as a layout."""
        return cls.from_frame(FeatureTable.fit(df, numbers, categories).frame)

    @classmethod
    def from_frame(cls, features: DataFrame) -> "FeatureLayout":
        """Collect a feature DataFrame into a layout. The inverse of `to_frame`."""
        rows = sorted(features.head(MAX_FEATURES + 1))
        if len(rows) > MAX_FEATURES:
            raise ValueError(
                f"over {MAX_FEATURES} features are too many for a model; select some first"
            )
        return cls(
            tuple(row.feature for row in rows if row.category is None),
            tuple(features.schema["category"].metadata["categories"]),
            tuple(
                (row.category, row.level) for row in rows if row.category is not None
            ),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, with its zero-based position."""
        category_levels = [(None, None)] * len(self.numbers) + list(self.levels)
        rows = [
            (position, name, *category_levels[position])
            for position, name in enumerate(self.names)
        ]
        features = create_local_df(
            spark, rows, "position int, feature string, category string, level string"
        )
        return features.withMetadata("category", {"categories": list(self.categories)})

    def to_table(self, spark: SparkSession) -> FeatureTable:
        return FeatureTable(
            self.numbers, self.categories, self.width, self.to_frame(spark)
        )

    @cached_property
    def names(self) -> list[str]:
        return [*self.numbers, *map("_".join, self.levels)]

    @property
    def width(self) -> int:
        return len(self.numbers) + len(self.levels)

    @property
    def slot_columns(self) -> list[str]:
        return [slot_column(category) for category in self.categories]

    def slots_of(self, category: str) -> list[int]:
        return [
            slot
            for slot, (level_category, _) in enumerate(self.levels)
            if level_category == category
        ]

    def only(self, names: Collection[str]) -> "FeatureLayout":
        """Return the layout restricted to `names`, such as a random forest's selection. Rows must be re-encoded."""
        levels = tuple(level for level in self.levels if "_".join(level) in names)
        categories = tuple(dict.fromkeys(category for category, _ in levels))
        return FeatureLayout(
            tuple(name for name in self.numbers if name in names), categories, levels
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Apply `FeatureTable.encode` using this layout's features."""
        return self.to_table(df.sparkSession).encode(df)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Replace each category's slot with its level, as a string."""
        for category in self.categories:
            rows = [(self.levels[slot][1], slot) for slot in self.slots_of(category)]
            levels = create_local_df(
                encoded.sparkSession,
                rows,
                f"{category} string, {slot_column(category)} int",
            )
            encoded = join_lookup(encoded, levels, [slot_column(category)], "left")
        return encoded.drop(*self.slot_columns)

    def with_vector(
        self, encoded: DataFrame, output_col: str = "features"
    ) -> DataFrame:
        """Assemble the features in the output of `encode` into one MLlib vector column."""
        inputs, df = list(self.numbers), encoded
        for category in self.categories:
            if slots := self.slots_of(category):
                # Declaring the cardinality saves a pass. Unseen levels map to an extra last index, which is dropped.
                index = F.coalesce(
                    F.col(slot_column(category)) - slots[0], F.lit(len(slots))
                )
                metadata = {"ml_attr": {"type": "nominal", "num_vals": len(slots) + 1}}
                df = df.select(
                    "*", index.alias(f"_index_{category}", metadata=metadata)
                )
                df = (
                    OneHotEncoder(
                        inputCol=f"_index_{category}", outputCol=f"_{category}"
                    )
                    .fit(df)
                    .transform(df)
                )
                inputs.append(f"_{category}")
        return (
            VectorAssembler(inputCols=inputs, outputCol=output_col)
            .transform(df)
            .select(*encoded.columns, output_col)
        )
