from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchframe.operators import scan
from matchframe.operators.arrays import from_matrix
from matchframe.operators.blocks import MatrixBlocks, Moments
from matchframe.operators.dedupe import latest_per_key
from matchframe.operators.series import SLICE, SeriesSpec, has_oversized_group
from matchframe.operators.smoothing import SmoothingSpec
from matchframe.session import MAX_GROUP_ROWS
from tests.comparison import assert_same_rows

SPLIT_SERIES = SeriesSpec(("team",), ("id",))
UNSPLIT_SERIES = replace(SPLIT_SERIES, split=False)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one team has half of the rows."""
    return spark.range(3000).selectExpr(
        "id",
        "IF(id % 2 = 0, 'hot', string(id % 31)) AS team",
        "IF(id % 7 = 0, NULL, sin(id)) AS x",
    )


def test_detects_oversized_groups_by_row_count(skewed, configure):
    configure({MAX_GROUP_ROWS: 1500})
    assert not has_oversized_group(skewed, ["team"])
    configure({MAX_GROUP_ROWS: 1499})
    assert has_oversized_group(skewed, ["team"])


@pytest.mark.usefixtures("long_groups")
def test_hot_key_is_split_across_slices(skewed):
    slice_sizes = (
        SPLIT_SERIES.sliced(skewed)
        .where("team = 'hot'")
        .groupBy(SLICE)
        .count()
        .collect()
    )
    assert max(size for _, size in slice_sizes) < 600


@pytest.mark.usefixtures("long_groups")
def test_split_windows_match_unsplit_windows(skewed):
    def apply_windows(series: SeriesSpec):
        totals_df = series.totals_before(skewed, {"total": "x"})
        return series.reversed().trailing(totals_df, 12, {"mean": "avg(x) {window}"})

    assert_same_rows(apply_windows(SPLIT_SERIES), apply_windows(UNSPLIT_SERIES))


@pytest.mark.usefixtures("long_groups")
def test_scan_results_are_independent_of_slicing_and_batch_size(skewed, configure):
    df = skewed.selectExpr(
        "*", "id % 5 > 0 AS played", "IF(id % 5 > 0, array(x), NULL) `values`"
    )
    smoothing = SmoothingSpec(1, np.array([[0.5], [1.0]]), (3,), 1)

    def build_features(_, means):
        return np.concatenate([means.weighted, means.moving], axis=1)[:, :, 0]

    expected = scan.with_features(
        df, UNSPLIT_SERIES, smoothing, build_features
    ).toArrow()
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1})
    assert_same_rows(
        scan.with_features(df, SPLIT_SERIES, smoothing, build_features), expected
    )


def test_duplicate_keys_are_dropped_before_shuffle(skewed, capsys):
    latest_per_key(skewed.withColumnRenamed("id", "ingest_seq"), ["team"]).explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_moments_are_tree_aggregated_across_partitions(spark):
    df = spark.range(500, numPartitions=20)
    values_col = F.expr("array(1e9 + id % 13, sin(id), 0.1D)")
    with MatrixBlocks(df, values_col, F.expr("id % 2")) as blocks:
        odd_moments = blocks.by_period(Moments.of)[1]
    odd_ids = np.arange(1, 500, 2)
    expected = np.cov([odd_ids % 13, np.sin(odd_ids)], bias=True)
    np.testing.assert_allclose(
        odd_moments.scatter[:2, :2] / odd_moments.count, expected, atol=1e-6
    )
    assert (odd_moments.count, odd_moments.deviation[2]) == (250, 0)


def make_points_df(spark, id_column: str, coordinates: np.ndarray, **columns):
    columns = {
        id_column: np.arange(len(coordinates)),
        **columns,
        "point": from_matrix(coordinates),
    }
    return spark.createDataFrame(pa.table(columns))
