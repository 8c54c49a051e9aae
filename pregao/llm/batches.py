"""Column functions and group functions on plain lists and NumPy arrays, fed by Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType, _parse_datatype_string

#: Bytes of texts that a Python worker holds as objects at a time; a longer text is alone.
SLICE_BYTES = 4 << 20


def slices(batch: pa.Array | pa.RecordBatch) -> Iterator[pa.Array | pa.RecordBatch]:
    """``batch`` in parts of about ``SLICE_BYTES``."""
    rows = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
    return (batch.slice(start, rows) for start in range(0, len(batch), rows))


def list_udf(function: Callable[[list], list], returns: str) -> Callable[..., Column]:
    """A column function from one that turns a list of values into a list of results.

    A result of several fields is a tuple.  The function is evaluated once a
    row, however many of its fields are used.
    """
    kind = to_arrow_type(_parse_datatype_string(returns))

    def run(column: pa.Array) -> pa.Array:
        parts = [pa.array(function(part.to_pylist()), type=kind) for part in slices(column)]
        return pa.concat_arrays(parts) if parts else pa.array([], type=kind)

    return F.arrow_udf(run, returns).asNondeterministic()


def map_arrays(df: DataFrame, schema: str, function: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]) -> DataFrame:
    """Apply ``function`` to the batches of each partition; it yields columns by name."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], type=f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def map_groups(df: DataFrame, key: str, schema: str, function: Callable[[dict[str, np.ndarray]], dict]) -> DataFrame:
    """Apply ``function`` to whole groups of rows with one ``key``, many groups at a time.

    It gets each column as an array, sorted by ``key``.  Groups must be small
    enough for a task; see :func:`pregao.llm.buckets.cells`.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            last = int(np.searchsorted(keys, keys[-1]))
            if held and (last or held[-1].column(key)[-1].as_py() != keys[0]):
                yield arrays([*held, batch.slice(0, last)])
                held = []
            elif last:
                yield arrays([batch.slice(0, last)])
            held.append(batch.slice(last))
        if held:
            yield arrays(held)

    def arrays(batches: list[pa.RecordBatch]) -> dict:
        table = pa.Table.from_batches(batches)
        return function({name: table.column(name).to_numpy() for name in table.column_names})

    grouped = df.repartition(F.col(key)).sortWithinPartitions(key)
    return map_arrays(grouped, schema, whole)
