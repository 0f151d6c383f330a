"""Run a Python function over whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.llm.storage import fresh_fields, fresh_name

# Rows handled at once inside a task; bounds the Python objects that are alive.
SLICE_ROWS = 256


def map_texts(
    df: DataFrame, text: str, keep: list[str], result: T.StructType, build: Callable[[], Callable[[list[str]], list[tuple]]]
) -> DataFrame:
    """Columns `keep` of `df` and the fields of `result` computed from `text`.

    `build` runs once per task and returns a function from a list of texts to
    one tuple per text.  A null text is passed as the empty string.  A result whose
    name a column of `keep` has already gets an underscore after its name.
    """
    kept = df.select(*[F.col(f"`{c}`") for c in keep])
    source = df.select(*[F.col(f"`{c}`") for c in keep], F.coalesce(F.col(f"`{text}`"), F.lit("")).alias(fresh_name(kept, "_text")))
    schema = T.StructType([*kept.schema.fields, *fresh_fields(kept, result.fields)])
    arrow = to_arrow_schema(schema)
    fields = [arrow.field(i) for i in range(len(keep), len(schema))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = build()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                rows = compute(part.column(part.num_columns - 1).to_pylist())
                made = zip(*rows) if rows else [[] for _ in fields]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *(pa.array(list(v), f.type) for v, f in zip(made, fields))],
                    names=arrow.names,
                )

    return source.mapInArrow(run, schema)
