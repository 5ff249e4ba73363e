"""Add a column that Python works out from each row's text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 1000


def attach_from_text(docs: DataFrame, text: str, name: str, kind: str, work: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """`docs` with a column `name` of type `kind`, which replaces one of that name. `work`
    gets the texts of up to 1,000 rows at a time and returns their values. A text that
    is among the columns kept goes to Python once, as part of its row."""
    kept = [c for c in docs.columns if c != name]
    columns = [F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")]
    own = text in kept and docs.schema[text].dataType.simpleString() == "string"
    if not own:
        columns.append(F.col(f"`{text}`").cast("string").alias("text"))
    place = kept.index(text) if own else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                row = part.column(0)
                texts = part.column(1) if place is None else row.field(place)
                yield pa.RecordBatch.from_arrays([row, work(texts)], ["row", "value"])

    packed = docs.select(*columns)
    done = packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, value {kind}")
    return done.select(*[F.col(f"row.`{c}`").alias(c) for c in kept], F.col("value").alias(name))
