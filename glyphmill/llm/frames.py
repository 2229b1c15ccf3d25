"""DataFrame and Arrow utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from glyphmill.llm.arrays import sizes_to_offsets, run_starts
from glyphmill.session import get_shuffle_partitions

# Approximate amount of text a task processes at once, regardless of Spark's batch size. A text is never split.
SLICE_BYTES = 1 << 18

Annotator = Callable[..., Sequence]


def temp_column_name() -> str:
    """Return a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def explode_range(limit: Column | int) -> Column:
    """Generate one row per integer in ``[0, limit)``. ``limit`` must be positive."""
    return F.explode(F.sequence(F.lit(0), F.lit(limit) - 1))


def slices(
    batches: Iterable[pa.RecordBatch], column: str | int, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries, sized by the value lengths of a string, binary or list column."""
    for batch in batches:
        values = batch.column(column)
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        offsets = sizes_to_offsets(np.maximum(lengths.fill_null(0).to_numpy(), 64))
        boundaries = np.flatnonzero(run_starts(offsets[:-1] // size)).tolist()
        for start, end in zip(boundaries, [*boundaries[1:], len(batch)]):
            yield batch.slice(start, end - start)


def blocks(
    batches: Iterable[pa.RecordBatch], key: str, weight_col: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` into blocks, never splitting a key across blocks.

    A block ends after the first key that brings its sum of ``weight_col`` to at least ``limit``.
    """
    buffer, buffer_weight, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        cum_weights = sizes_to_offsets(batch[weight_col].to_numpy())
        is_new_key = run_starts(keys)
        is_new_key[0] = keys[0] != last_key
        key_starts = np.flatnonzero(is_new_key)
        weight_before_key = cum_weights[key_starts]
        start = 0
        while (
            idx := np.searchsorted(
                weight_before_key, cum_weights[start] + limit - buffer_weight
            )
        ) < len(key_starts):
            yield pa.concat_batches(
                [*buffer, batch.slice(start, key_starts[idx] - start)]
            )
            buffer = []
            buffer_weight = 0
            start = key_starts[idx]
        buffer.append(batch.slice(start))
        buffer_weight += cum_weights[-1] - cum_weights[start]
        last_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def annotate(
    rows: DataFrame,
    inputs: Sequence[str],
    schema: str,
    factory: Callable[[], Annotator],
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` to every row without a shuffle. Only ``inputs`` are sent to Python.

    ``factory`` is called once per task and returns a function that maps a slice of the input columns to
    the new columns. Slices are sized by the first input column.
    """
    output_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_type))

    @F.arrow_udf(output_type)
    def annotate_udf(values: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotator = factory()
        for batch in slices(
            map(pa.RecordBatch.from_struct_array, values), 0, slice_size
        ):
            columns = [
                (
                    column.cast(field.type, safe=False)
                    if isinstance(column, pa.Array)
                    else pa.array(column, field.type)
                )
                for column, field in zip(annotator(*batch.columns), fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(columns, fields=fields)

    # The UDF is deterministic, but is marked otherwise so Spark doesn't re-evaluate it for each filter on its result.
    result_col = temp_column_name()
    rows = rows.withColumn(
        result_col, annotate_udf.asNondeterministic()(F.struct(*inputs))
    )
    return rows.withColumns(
        {name: F.col(result_col)[name] for name in output_type.names}
    ).drop(result_col)


def with_group_totals(
    rows: DataFrame,
    key: str,
    *totals: Column,
    having: Column | None = None,
    salt_by: str = "doc_id",
) -> DataFrame:
    """Join per-``key`` aggregates onto each row, keeping only the groups that satisfy ``having``.

    The join is salted across all shuffle partitions, so it tolerates heavily skewed keys.
    """
    salted = rows.withColumn(
        "salt",
        F.pmod(F.hash(salt_by), F.lit(get_shuffle_partitions(rows.sparkSession))),
    )
    groups = salted.groupBy(key).agg(*totals, F.collect_set("salt").alias("salt"))
    groups = groups if having is None else groups.where(having)
    return salted.join(
        groups.withColumn("salt", F.explode("salt")), [key, "salt"]
    ).drop("salt")
