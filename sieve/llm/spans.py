"""Found passages of texts: their columns, their text form, and their digest."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.llm.documents import whole_text
from sieve.llm.tokens import text_blocks

SPAN = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]
)
SPAN_TYPE = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"
Span = tuple[str, int, int, float]


def find_spans(
    docs: DataFrame,
    find: Callable[[list[str]], list[list[Span]]],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col`` and ``spans`` per document, as ``find`` gives them for blocks of texts.

    Offsets count code points, the end is exclusive. A NULL text is an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_blocks(batch, 1):
                names = ("kind", "start", "end", "score")
                rows = [[dict(zip(names, span)) for span in spans] for spans in find(texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(rows, pa.list_(SPAN))], names=[id_col, "spans"]
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, whole_text(text_col).alias("text")).mapInArrow(
        run, f"`{id_col}` {id_type}, spans {SPAN_TYPE}"
    )


def count_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def spans_text(kinds: list[str] | None = None) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order; only ``kinds`` if given."""
    spans = F.col("spans")
    if kinds is not None:
        spans = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
