"""Run a Python function over the texts of a table, batch by batch, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

# Rows handed to a worker are cut into slices of about this many bytes of input, so that
# what a function makes of one slice stays small whatever the length of the texts.
SLICE_BYTES = 16 * 1024 * 1024


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``SLICE_BYTES`` each (one row at least)."""
    rows = max(1, int(batch.num_rows * SLICE_BYTES / max(1, batch.nbytes)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def map_column(df: DataFrame, keep: Sequence[str], value: str, value_type: str,
               outputs: str, make: Callable[[], Callable[[list], Sequence[Iterable]]]) -> DataFrame:
    """``keep`` columns of every row, followed by columns computed from column ``value``.

    ``make()`` is called once in each task and returns a function from a list of values to
    one list for each column of the DDL text ``outputs``.  Extra columns of ``df`` are not
    read.  Rows keep their order within a partition; no row is added or lost.
    """
    made = _parse_datatype_string(outputs)
    schema = StructType([StructField(c, df.schema[c].dataType) for c in keep] + made.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for part in slices(batch):
                columns = function(part.column(part.num_columns - 1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    part.columns[:-1] + [pa.array(c, type=t) for c, t in zip(columns, types)],
                    names=schema.names)

    from pyspark.sql.pandas.types import to_arrow_type
    types = [to_arrow_type(f.dataType) for f in made.fields]
    return df.select(*keep, F.col(value).cast(value_type).alias("_value")).mapInArrow(run, schema)
