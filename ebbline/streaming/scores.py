"""Classifier monitoring over a stream of scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.operators.roc import confusion_cell, with_prediction
from ebbline.schemas import PERIOD
from ebbline.storage.scratch import materialize
from ebbline.storage.workspace import Workspace
from ebbline.streaming.runner import TableStream


def monitor_scores(
    scores: DataFrame, thresholds: DataFrame, workspace: Workspace
) -> TableStream:
    """Maintain `score_counts`: alert, failure and confusion counts per model, split and week at fixed `thresholds`.

    Models without a threshold are excluded. There is no watermark, so late rows always count toward their own
    week. State stays small without one: one row per model, split and week, regardless of the number of riders.
    """
    table = workspace.table("score_counts", ("model", "split", *PERIOD))
    predictions_df = with_prediction(
        scores.join(thresholds.select("model", "threshold"), "model"),
        F.col("threshold"),
    )
    counts_df = predictions_df.groupBy(*table.keys).agg(
        F.count("*").alias("n_rows"),
        F.expr("count_if(predicted is null) as failed"),
        F.expr("count_if(predicted = 1) as alerts"),
        F.expr(
            "count_if(predicted is not null and (label in (0, 1)) is not true) as unlabelled"
        ),
        *map(confusion_cell, ("tp", "fp", "fn", "tn")),
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        # Spark commits state only when a batch is computed, so materialize even a replayed batch that the table skips.
        table.upsert(materialize(batch_df), tag)

    return TableStream(counts_df, process_batch, table, output_mode="update")
