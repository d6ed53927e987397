"""Run a finite-state machine over the ordered rows of each key as a parallel prefix scan.

Each state depends on the previous one, which would normally require one task per key. With a small
state space, each chunk of rows can instead be reduced to a transition table from start state to
end state, and the tables composed (Ladner and Fischer, "Parallel prefix computation", 1980).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    get,
    inline,
    lit,
    map_from_arrays,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from toxledger.operators.joins import lookup
from toxledger.sources.scratch import materialize

ROWS_PER_CHUNK = 256

# Each chunk is processed in batches of this many rows.
_ROWS_PER_BATCH = 16


def with_states(
    rows: DataFrame,
    by: Sequence[str],
    step: Callable[[Column, Column], Column],
    states: int,
    chunk_rows: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Add the ``state`` before each row is processed, an int less than ``states``.

    Each row must have a 1-based ``position`` within its key and the key's ``initial`` state.
    ``step`` maps a state and a row's ``input`` to the next state. At most ``chunk_rows`` rows are
    collected into one array.
    """
    payload_cols = rows.drop(*by, "initial", "position").columns
    sorted_rows = sort_array(collect_list(struct("position", *payload_cols))).alias(
        "_rows"
    )
    chunk_no = expr(f"(position - 1) div {chunk_rows} + 1").alias("position")
    chunks_df = materialize(rows.groupBy(*by, "initial", chunk_no).agg(sorted_rows))

    if chunks_df.where("position > 1").isEmpty():
        chunks_df = chunks_df.withColumn("state", col("initial"))
    else:
        # Only full chunks can have a successor, so only they need a transition table.
        transitions = when(size("_rows") == chunk_rows, _ends(step, states)).alias(
            "input"
        )
        transitions_df = chunks_df.select(*by, "initial", "position", transitions)
        start_states_df = with_states(
            transitions_df,
            by,
            lambda state, end_states: get(end_states, state),
            states,
            chunk_rows,
        )
        chunks_df = lookup(
            chunks_df, start_states_df.select(*by, "position", "state"), *by, "position"
        )

    row_states = _walk(step).alias("state")
    exploded_df = chunks_df.select(
        *by, "initial", inline(arrays_zip("_rows", row_states))
    )
    return exploded_df.select(*by, "initial", "_rows.*", "state")


def _fold_in_batches(
    initial_value: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Fold the inputs of a chunk, passing ``merge`` one batch at a time as an array."""
    batch_starts = sequence(lit(1), size("_rows"), lit(_ROWS_PER_BATCH))
    batches = transform(
        batch_starts, lambda start: F.slice("_rows", start, _ROWS_PER_BATCH)["input"]
    )
    return aggregate(batches, initial_value, merge)


def _ends(step: Callable[[Column, Column], Column], states: int) -> Column:
    """Return a chunk's end state for each start state. Converged states are evaluated only once."""

    def apply_batch(current_states: Column, inputs: Column) -> Column:
        distinct_states = array_distinct(current_states)
        next_states = transform(
            distinct_states, lambda state: aggregate(inputs, state, step)
        )
        # Wrap the map in an array so that it is built once rather than for every state.
        wrapped_map = array(map_from_arrays(distinct_states, next_states))
        return transform(
            wrapped_map,
            lambda transitions: transform(
                current_states, lambda state: transitions[state]
            ),
        )[0]

    return _fold_in_batches(lit(list(range(states))), apply_batch)


def _walk(step: Callable[[Column, Column], Column]) -> Column:
    """Return the state before each row of a chunk. Appends copy the array, so they are batched."""

    def append_next_state(acc: Column, value: Column) -> Column:
        return array_append(acc, step(element_at(acc, -1), value))

    def apply_batch(acc: Column, inputs: Column) -> Column:
        batch_states = aggregate(inputs, F.slice(acc, -1, 1), append_next_state)
        return concat(acc, F.slice(batch_states, 2, _ROWS_PER_BATCH))

    return F.slice(_fold_in_batches(array("state"), apply_batch), 1, size("_rows"))
