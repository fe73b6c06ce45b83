"""Small DataFrame helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def fold(key: str, parts: int) -> Column:
    """Remainder of the CRC-32 of a key's decimal text: a fixed split of the rows."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def narrow(df: DataFrame, *columns: str) -> DataFrame:
    """Only the named columns, so that a table's other columns can never clash with new ones."""
    return df.select(*[F.col(f"`{c}`") for c in columns])


def map_batches(df: DataFrame, run: Callable[[pa.RecordBatch], Iterator[dict]], schema: str) -> DataFrame:
    """``mapInArrow`` for functions that turn a batch into dicts of columns."""
    kind = StructType.fromDDL(schema)

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(kind)
        for batch in batches:
            for columns in run(batch):
                yield pa.RecordBatch.from_arrays(
                    [_as_array(columns[f.name], f.type) for f in arrow], schema=arrow
                )

    return df.mapInArrow(over, kind)


def _as_array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if isinstance(values, pa.Array):
        return values if values.type == kind else values.cast(kind)
    return pa.array(values, type=kind)
