"""Shared helpers: Arrow batch mapping and byte-level words.

``annotate`` runs a plain function over Arrow batches. Batches are independent,
so a task that is lost is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: What separates words and blank text everywhere in this package.
SPACES = " \t\n\r\x0b\x0c"


def fields(ddl: str) -> T.StructType:
    """A schema from its DDL text."""
    return T.StructType.fromDDL(ddl)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds what a task holds of their words at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def annotate(df: DataFrame, reads: str, adds: str, make: Callable[[], Callable[[list], dict]],
             keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``df`` with new columns computed from column ``reads``.

    ``make()`` builds, once a task, a function from a list of values to a
    dictionary of the columns in the DDL text ``adds``. Where a kept column has
    the name of a new one, the new one replaces it.
    """
    new = fields(adds)
    keep = [c for c in keep if c not in new.names]
    schema = T.StructType([*(df.schema[c] for c in keep), *new])
    arrow = to_arrow_schema(new)
    at = keep.index(reads) if reads in keep else len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in slices(batches):
            made = work(batch.column(at).to_pylist())
            arrays = [batch.column(i) for i in range(len(keep))]
            arrays += [pa.array(made[f.name], f.type) for f in arrow]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.select(*(df[c] for c in keep), *[df[reads].alias("_read")] * (reads not in keep)).mapInArrow(run, schema)


def text_shards(docs: DataFrame, text: str, megabytes: int) -> int:
    """How many shards of about ``megabytes`` of text there are, so that one stays as large as it is when the table grows."""
    return (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // (megabytes << 20) + 1


def batch_numbers() -> Iterator[int]:
    """Numbers for the batches of a task that no other task gives; the same if the task is run again."""
    return count(TaskContext.get().partitionId() << 32)


class Remembered(dict):
    """A function's results by argument; emptied when ``most`` are held, which bounds the memory."""

    def __init__(self, function: Callable, most: int, longest: int = 200):
        super().__init__()
        self.function, self.most, self.longest = function, most, longest

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[key] = value
        return value


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, as UTF-8."""
    return text.encode().lower().split() if text else []
