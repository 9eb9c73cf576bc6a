"""Apply a Python function to the text of every row of a table, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lexidrift.llm.words import text_column

_SQL_NAMES = {"int64": "bigint", "int32": "int", "double": "double", "float": "float", "string": "string", "bool": "boolean", "binary": "binary"}


def sql_type(kind: pa.DataType) -> str:
    if pa.types.is_list(kind):
        return f"array<{sql_type(kind.value_type)}>"
    if pa.types.is_struct(kind):
        return f"struct<{','.join(f'{f.name}:{sql_type(f.type)}' for f in kind)}>"
    return _SQL_NAMES[str(kind)]


def annotate_texts(docs: DataFrame, prepare: Callable[[], Callable[[bytes | None], tuple]],
                   fields: Sequence[tuple[str, Any]], carry: Sequence[str] | None = None) -> DataFrame:
    """Add what a function finds in each text.

    ``prepare`` runs once in each task and returns the function, which gets a whole
    text as UTF-8 bytes (or None) and returns one value for each of ``fields``
    (pairs of name and Arrow type).  The result has two struct columns:
    ``document`` with the ``carry`` columns (all by default) and ``found`` with the
    new fields, so that columns of the table never clash with new ones.
    """
    names = docs.columns if carry is None else carry
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("document"),
                         F.col("text").cast("string").alias("text"))
    fields = [pa.field(name, kind) for name, kind in fields]
    found = StructType.fromDDL(",".join(f"{f.name} {sql_type(f.type)}" for f in fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = None
        for batch in batches:
            if not batch.num_rows:
                continue
            function = function or prepare()
            columns = zip(*[function(text) for text in text_column(batch)], strict=True)
            arrays = [pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.StructArray.from_arrays(arrays, fields=fields)],
                                             names=["document", "found"])

    return packed.mapInArrow(run, StructType([packed.schema["document"], StructField("found", found)]))
