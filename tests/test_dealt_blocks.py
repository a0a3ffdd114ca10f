"""Boosting repartitions rows after binning, and its passes report no metrics from the input's query plan."""

import numpy as np
import pytest

from ebbline.models import blocks
from ebbline.models.blocks import RowBlocks
from ebbline.operators.encoding import FeatureLayout
from tests.support import stage_counts

NUM_ROWS = 20_000


def test_repartitioned_blocks_contain_all_rows_in_deterministic_order(
    spark, monkeypatch
):
    def convert(columns):
        number = columns["id"] // 2
        return {
            "pair": np.array([number, 3 * number], np.uint16),
            "key": (number % 3).astype(np.uint64),
        }

    def collect_partitions(df) -> list[list]:
        with RowBlocks.deal(df, convert, "key", 4) as cached:
            return (
                cached.rdd.map(
                    lambda block: np.vstack([block["pair"], block["key"]]).T.tolist()
                )
                .glom()
                .collect()
            )

    monkeypatch.setattr(blocks, "BLOCK_ROWS", 150)
    partitions = collect_partitions(spark.range(0, 600, 1, 1))
    assert partitions == collect_partitions(spark.range(599, -1, -1, 3))
    assert [list(map(len, partition)) for partition in partitions] == [
        [150, 50]
    ] * 3 + [[]]
    actual = sorted(
        row for partition in partitions for block in partition for row in block
    )
    assert actual == sorted(
        [[number, 3 * number, number % 3] for number in range(300)] * 2
    )
