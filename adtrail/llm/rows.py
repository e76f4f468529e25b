"""Per-text work in Arrow batches: one result struct beside each input row."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from adtrail.llm.texthash import slices


def with_result(df: DataFrame, name: str, fields: T.StructType, text: str,
                compute: Callable[..., list], inputs: Sequence[str] = ()) -> DataFrame:
    """``df`` with a struct column ``name`` of what ``compute`` gives for the text of each row.

    ``compute`` takes the texts of many rows, or the columns named in ``inputs``,
    and returns one array per field.
    Every other column is kept as it is; a column already called ``name`` is
    replaced.  A stage without shuffle: rows stay in their partitions.
    """
    kept = df.drop(name)
    schema = T.StructType([*kept.schema.fields, T.StructField(name, fields, False)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            found = pa.StructArray.from_arrays([pa.array(x) for x in compute(*map(part.column, inputs or [text]))], fields.names)
            yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, name])

    return kept.mapInArrow(run, schema)
