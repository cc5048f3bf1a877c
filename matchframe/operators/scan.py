"""Point-in-time weighted and moving means of many columns over the preceding rows of a series.

Spark has no window function for an exponentially weighted mean, and hundreds of emulated ones
are slow to plan and run. Instead, Spark shuffles and sorts the rows, and each task streams them
through NumPy in small chunks, keeping only a fixed-size `SmoothingState` rather than the whole
series in memory. A series that is too long for one task is split into slices, each initialised
with the state of the preceding slices.

Input rows have a `values` array of doubles and a `played` flag. Unplayed rows, such as upcoming
fixtures, have null `values` and read the state without updating it.

Features are several times wider than their input values. To pair rows from two series, such as
the two sides of a game, `with_initial_histories` and `with_pair_features` therefore shuffle the
values instead of the features.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from matchframe.operators.arrays import DOUBLES, from_matrix, to_matrix
from matchframe.operators.series import OPENS, SLICE, SeriesSpec
from matchframe.operators.smoothing import SmoothingState, RunningMeans, SmoothingSpec
from matchframe.sources.scratch import checkpoint

Batches = Iterable[pa.RecordBatch]
Chunks = Iterable[tuple[pa.RecordBatch, RunningMeans]]
# Maps the `played` flags of consecutive rows to the indices of the rows to emit and the number
# of played rows included in each emitted row's means.
ViewTransform = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

BLOCK_COLUMN = "_block"
# A task keeps the state of every series in its block in memory.
MAX_SERIES_PER_BLOCK = 20_000

_HISTORY, _OPENING = "_history", "_opening"
_PAIRS_PER_BATCH = 500


def before_each_row(played: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(len(played)), played.cumsum() - played


def before_unplayed_rows(played: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.flatnonzero(~played), played.cumsum()[~played]


def after_last_row(played: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Select each chunk's last row, including that row in its means.

    The final result for a series is the row with the highest `games`.
    """
    return np.arange(len(played))[-1:], played.cumsum()[-1:]


def with_features(
    df: DataFrame,
    series: SeriesSpec,
    smoothing: SmoothingSpec,
    build_features: Callable[[pa.RecordBatch, RunningMeans], np.ndarray],
    select_rows: ViewTransform = before_each_row,
) -> DataFrame:
    """Replace `values` with `games` (played rows so far) and `features` from `build_features`."""
    passthrough_fields = [field for field in df.schema if field.name != "values"]
    columns = [field.name for field in passthrough_fields]
    schema = StructType(
        [
            *passthrough_fields,
            StructField("games", LongType()),
            StructField("features", DOUBLES),
        ]
    )

    def append_features(chunks: Chunks) -> Iterator[pa.RecordBatch]:
        for batch, means in chunks:
            with_games = batch.select(columns).append_column(
                "games", pa.array(means.games)
            )
            yield with_games.append_column(
                "features", from_matrix(build_features(batch, means))
            )

    return scan(df, series, smoothing, append_features, schema, select_rows)


def with_states(
    df: DataFrame,
    series: SeriesSpec,
    smoothing: SmoothingSpec,
    initial_states_df: DataFrame | None = None,
) -> DataFrame:
    """Return played rows with the `games` count and serialised `state` after each row.

    A series with a `state` in `initial_states_df` resumes from that `SmoothingState`.
    """
    columns = df.columns
    schema = df.selectExpr(
        "*", "0L AS games", "binary(NULL) AS state"
    ).schema.toNullable()

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in _split_batches(batches, smoothing.chunk_rows):
            segment_states = []
            for is_series_start, start, _, values in _iter_series_segments(
                batch, smoothing
            ):
                if is_series_start:
                    state = _restore_history(batch, start, smoothing) or SmoothingState(
                        smoothing
                    )
                segment_states.append(state.trace(values))
            states = np.concatenate(segment_states)
            size = states.itemsize * states.shape[1]
            data = pa.py_buffer(states.tobytes())
            serialised = pa.Array.from_buffers(
                pa.binary(size), len(states), [None, data]
            )
            new_columns = [states[:, 0].astype(np.int64), serialised.cast(pa.binary())]
            played = batch.filter(_to_boolean_mask(batch, "played")).select(columns)
            yield pa.record_batch([*played.columns, *new_columns], schema.names)

    seed_df = (
        None
        if initial_states_df is None
        else initial_states_df.selectExpr(*series.keys, f"state AS {_HISTORY}")
    )
    return _partition_and_sort(df, series, smoothing, seed_df).mapInArrow(
        process_partition, schema
    )


def with_initial_histories(
    df: DataFrame, series: SeriesSpec, smoothing: SmoothingSpec
) -> DataFrame:
    """Attach the preceding smoothing state to each row where a series enters a block.

    All rows must be played, and `BLOCK_COLUMN` can hold any integer. Each block can then be
    smoothed independently. A series may leave and re-enter a block, but long runs are cheapest.
    """
    columns = df.columns
    schema = df.selectExpr("*", f"binary(NULL) AS {_OPENING}").schema.toNullable()

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        state, current_block = None, None
        for batch in _split_batches(batches, smoothing.chunk_rows):
            played = batch.filter(_to_boolean_mask(batch, "played")).select(columns)
            initial_states = []
            block_ids = played[BLOCK_COLUMN].to_numpy()
            for is_series_start, segment_start, _, values in _iter_series_segments(
                batch, smoothing
            ):
                if is_series_start:
                    state = _restore_history(
                        batch, segment_start, smoothing
                    ) or SmoothingState(smoothing)
                    current_block = None
                segment_blocks = block_ids[len(initial_states) :][: len(values)]
                for start, stop in _iter_run_bounds(segment_blocks):
                    initial_states.append(
                        None
                        if segment_blocks[start] == current_block
                        else state.to_bytes()
                    )
                    initial_states.extend([None] * (stop - start - 1))
                    state.advance(values[start:stop])
                    current_block = segment_blocks[start]
            yield played.append_column(_OPENING, pa.array(initial_states, pa.binary()))

    return _partition_and_sort(df, series, smoothing).mapInArrow(
        process_partition, schema
    )


def with_pair_features(
    df: DataFrame,
    series: SeriesSpec,
    side_column: str,
    smoothing: SmoothingSpec,
    build_features: Callable[[pa.RecordBatch, RunningMeans], np.ndarray],
    use_checkpoint: bool = False,
) -> DataFrame:
    """Combine each pair of rows into `first` and `second` structs and their `features`.

    Expects complete blocks from `with_initial_histories`, although series that stay in one block
    need no initial state. Paired rows share their block, order columns and all keys but the last.
    The row with the lower `side_column` is first. `smoothing.prepare` receives complete pairs in
    that order, so values need not be duplicated across both rows.

    If `use_checkpoint` is set, the sorted values are checkpointed eagerly. Each read of the result
    then recomputes the means without a shuffle, which avoids storing the much wider features.
    """
    *group_keys, member_key = series.keys
    side_schema = df.drop("values", BLOCK_COLUMN, _OPENING).schema
    schema = (
        StructType()
        .add("first", side_schema)
        .add("second", side_schema)
        .add("features", DOUBLES)
    )

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        states = {}
        for batch in _align_batches_to_pairs(batches):
            block_means = []
            for start, stop in _iter_run_bounds(
                _to_boolean_mask(batch, OPENS).cumsum()
            ):
                if batch[OPENS][start].as_py():
                    states = {}
                block_means.append(
                    _compute_interleaved_means(
                        batch[start:stop], member_key, states, smoothing
                    )
                )
            features = build_features(
                batch,
                RunningMeans(*map(np.concatenate, zip(*block_means, strict=True))),
            )
            sides = batch.select(side_schema.names).to_struct_array()
            first_indices = np.arange(0, len(batch), 2)
            pair_features = from_matrix(features.reshape(len(first_indices), -1))
            yield pa.record_batch(
                [
                    sides.take(first_indices),
                    sides.take(first_indices + 1),
                    pair_features,
                ],
                schema.names,
            )

    sorted_df = SeriesSpec(
        (BLOCK_COLUMN, *group_keys), (*series.order, side_column), split=False
    ).arranged(df)
    return (checkpoint(sorted_df) if use_checkpoint else sorted_df).mapInArrow(
        process_partition, schema
    )


def scan(
    df: DataFrame,
    series: SeriesSpec,
    smoothing: SmoothingSpec,
    build_output: Callable[[Chunks], Batches],
    schema: StructType | str,
    select_rows: ViewTransform = before_each_row,
) -> DataFrame:
    """Apply `build_output` to each partition's (batch, means) chunks to produce rows of `schema`."""

    def process_partition(batches: Batches) -> Batches:
        return build_output(_iter_smoothed_chunks(batches, smoothing, select_rows))

    return _partition_and_sort(df, series, smoothing).mapInArrow(
        process_partition, schema
    )


def _partition_and_sort(
    df: DataFrame,
    series: SeriesSpec,
    smoothing: SmoothingSpec,
    initial_states_df: DataFrame | None = None,
) -> DataFrame:
    """Co-locate and sort each series or slice, prepending its initial state row if it has one."""
    if series.split:
        df = series.sliced(df)
        initial_states_df = _compute_initial_histories(
            df, series, smoothing, initial_states_df
        )
        series = series.by_slice()
    if initial_states_df is not None:
        df = df.unionByName(initial_states_df, allowMissingColumns=True)
    return series.arranged(df)


def _restore_history(
    batch: pa.RecordBatch, index: int, smoothing: SmoothingSpec
) -> SmoothingState | None:
    serialised = (
        batch[_HISTORY][index].as_py() if _HISTORY in batch.schema.names else None
    )
    return SmoothingState.from_bytes(smoothing, serialised) if serialised else None


def _split_batches(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def _to_boolean_mask(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].fill_null(False).to_numpy(zero_copy_only=False)


def _iter_series_segments(
    batch: pa.RecordBatch, smoothing: SmoothingSpec
) -> Iterator[tuple[bool, int, int, np.ndarray]]:
    """Yield (is_series_start, start, stop, played values) for each series segment in a batch."""
    is_series_start = _to_boolean_mask(batch, OPENS)
    flat_values = batch["values"].flatten().to_numpy(zero_copy_only=False)
    values = smoothing.prepare(flat_values.reshape(-1, smoothing.width))
    played_offsets = np.concatenate([[0], _to_boolean_mask(batch, "played").cumsum()])
    for start, stop in pairwise(
        [0, *(np.flatnonzero(is_series_start[1:]) + 1).tolist(), batch.num_rows]
    ):
        yield is_series_start[start], start, stop, values[
            played_offsets[start] : played_offsets[stop]
        ]


def _iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, stop) bounds of each run of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


def _align_batches_to_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
    remainder = []
    for batch in _split_batches(batches, 2 * _PAIRS_PER_BATCH):
        combined = pa.concat_batches([*remainder, batch])
        num_paired_rows = combined.num_rows - combined.num_rows % 2
        remainder = [combined[num_paired_rows:]]
        if num_paired_rows:
            yield combined[:num_paired_rows]


def _compute_interleaved_means(
    batch: pa.RecordBatch, key_column: str, states: dict, smoothing: SmoothingSpec
) -> RunningMeans:
    """Compute the means before each row of a batch of consecutive rows from one block.

    Each series resumes from its entry in `states`, which is updated in place.
    """
    keys = batch[key_column].to_pylist()
    initial_states = (
        batch[_OPENING].to_pylist()
        if _OPENING in batch.schema.names
        else [None] * len(keys)
    )
    values = smoothing.prepare(to_matrix(batch["values"]))
    segments = []
    indices_by_key = {}
    for index, (key, initial_state) in enumerate(
        zip(keys, initial_states, strict=True)
    ):
        if initial_state:
            states[key] = SmoothingState.from_bytes(smoothing, initial_state)
        elif key not in states:
            states[key] = SmoothingState(smoothing)
        if (
            initial_state
            or key not in indices_by_key
            or len(indices_by_key[key]) == smoothing.chunk_rows
        ):
            indices_by_key[key] = []
            segments.append((states[key], indices_by_key[key]))
        indices_by_key[key].append(index)
    segment_means = [
        [means[:-1] for means in state.advance(values[indices])]
        for state, indices in segments
    ]
    order = np.concatenate([indices for _, indices in segments]).argsort()
    return RunningMeans(
        *(np.concatenate(arrays)[order] for arrays in zip(*segment_means, strict=True))
    )


def _iter_smoothed_chunks(
    batches: Batches, smoothing: SmoothingSpec, select_rows: ViewTransform
) -> Chunks:
    state = None
    for batch in _split_batches(batches, smoothing.chunk_rows):
        played = _to_boolean_mask(batch, "played")
        output_indices = []
        segment_means = []
        for is_series_start, start, stop, values in _iter_series_segments(
            batch, smoothing
        ):
            if is_series_start and (
                restored_state := _restore_history(batch, start, smoothing)
            ):
                state, start = restored_state, start + 1
            elif is_series_start:
                state = SmoothingState(smoothing)
            row_offsets, played_counts = select_rows(played[start:stop])
            output_indices.append(start + row_offsets)
            segment_means.append(
                [array[played_counts] for array in state.advance(values)]
            )
        indices = np.concatenate(output_indices)
        if len(indices):
            merged = (
                segment_means[0]
                if len(segment_means) == 1
                else map(np.concatenate, zip(*segment_means, strict=True))
            )
            yield (
                batch if len(indices) == batch.num_rows else batch.take(indices)
            ), RunningMeans(*merged)


def _compute_initial_histories(
    sliced_df: DataFrame,
    series: SeriesSpec,
    smoothing: SmoothingSpec,
    initial_states_df: DataFrame | None,
) -> DataFrame:
    """Return one initial state row per slice for series with multiple slices or a supplied state.

    Its order columns are null once unioned with the data, so the row sorts first in its slice.
    """
    keys = [*series.keys, SLICE]
    schema = StructType(
        [*sliced_df.select(*keys).schema, StructField(_HISTORY, BinaryType())]
    )

    def build_state_row(row: pa.RecordBatch, state: SmoothingState) -> pa.RecordBatch:
        return row.select(keys).append_column(_HISTORY, pa.array([state.to_bytes()]))

    def summarise_slices(batches: Batches) -> Iterator[pa.RecordBatch]:
        first_row, state = None, None
        for batch in _split_batches(batches, smoothing.chunk_rows):
            for is_slice_start, start, _, values in _iter_series_segments(
                batch, smoothing
            ):
                if is_slice_start:
                    if state is not None:
                        yield build_state_row(first_row, state)
                    first_row = batch.slice(start, 1)
                    state = SmoothingState(smoothing)
                state.advance(values)
        if state is not None:
            yield build_state_row(first_row, state)

    def accumulate_states(batches: Batches) -> Iterator[pa.RecordBatch]:
        state = None
        for row in _split_batches(batches, 1):
            if row[OPENS][0].as_py():
                state = SmoothingState(smoothing)
            yield build_state_row(row, state)
            state.absorb(SmoothingState.from_bytes(smoothing, row[_HISTORY][0].as_py()))

    spans_df = sliced_df.groupBy(*series.keys).agg(
        F.expr(f"min({SLICE}) AS first"),
        F.expr(f"min({SLICE}) < max({SLICE}) AS crosses"),
    )
    # At most one series crosses each slice boundary, which bounds the broadcast size.
    multi_slice_df = sliced_df.join(
        F.broadcast(spans_df.where("crosses")), list(series.keys), "left_semi"
    )
    summaries_df = (
        series.by_slice().arranged(multi_slice_df).mapInArrow(summarise_slices, schema)
    )
    slice_spec = SeriesSpec(series.keys, (SLICE,))
    if initial_states_df is None:
        return slice_spec.arranged(summaries_df).mapInArrow(accumulate_states, schema)
    # Treat the initial state of a multi-slice series as slice -1 so that it is merged first.
    seed_df = initial_states_df.join(spans_df, list(series.keys))
    seed_df = seed_df.selectExpr(
        *series.keys, f"IF(crosses, -1, first) AS {SLICE}", _HISTORY
    )
    summaries_df = summaries_df.union(seed_df.where(f"{SLICE} < 0"))
    accumulated_df = slice_spec.arranged(summaries_df).mapInArrow(
        accumulate_states, schema
    )
    return accumulated_df.union(seed_df).where(f"{SLICE} >= 0")
