"""Splitting CSV text into records.

A snapshot file's text is one cell, and a quoted field may hold newlines, so
records cannot be found by splitting lines. This Arrow function runs the
standard library's CSV tokenizer over each file's text: doubled quotes
become one quote, newlines inside quotes are kept, backslashes are plain
characters, and blank lines are skipped. Everything after tokenizing (binding
columns by header name, NA tokens, validation) is done with Spark expressions.

A task may get many files at once. They are handed back a few at a time, and a
file's fields become Arrow data as they are read, so a Python worker needs little
more memory than the text that Spark sends it.
"""

from __future__ import annotations

import csv
import re
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORDS_TYPE = T.ArrayType(T.ArrayType(T.StringType()))

# Lines with their ends, which quoted fields keep.
LINE = re.compile(r"[^\r\n]*(?:\r\n?|\n)|[^\r\n]+")
# Fields held as Python strings, and characters of text whose records are handed back together.
FIELDS, CHARACTERS = 50_000, 4_000_000


def read_records(text: str) -> Iterator[list[str]]:
    """The non-blank records of one CSV text; the first is the header.

    Repeated header names get a ``.1``, ``.2`` ... suffix so that every column
    keeps its own name. A leading byte-order mark is dropped.
    """
    # A field may be as long as its file; the tokenizer's own limit is one of the worker process.
    csv.field_size_limit(sys.maxsize)
    # A byte-order mark at the start belongs to the encoding, not to the first name.
    text = text.removeprefix("\ufeff")
    records = (r for r in csv.reader(m.group() for m in LINE.finditer(text)) if r)
    seen: dict[str, int] = {}
    header = []
    for name in next(records, []):
        n = seen.get(name, 0)
        header.append(name if n == 0 else f"{name}.{n}")
        seen[name] = n + 1
    if header:
        yield header
    yield from records


def split_records(text: str | None) -> list[list[str]] | None:
    """All records of one CSV text, as :func:`read_records` gives them."""
    return None if text is None else list(read_records(text))


def records_array(texts: Iterable[str | None]) -> pa.ListArray:
    """The records of each text as one Arrow array."""
    fields: list[str] = []
    done = [pa.array(fields, pa.string())]
    record_at, text_at = [0], []
    for text in texts:
        text_at.append(None if text is None else len(record_at) - 1)
        for record in read_records(text or ""):
            fields += record
            record_at.append(record_at[-1] + len(record))
            if len(fields) >= FIELDS:
                done.append(pa.array(fields, pa.string()))
                fields = []
    done.append(pa.array(fields, pa.string()))
    text_at.append(len(record_at) - 1)
    records = pa.ListArray.from_arrays(pa.array(record_at, pa.int32()), pa.concat_arrays(done))
    return pa.ListArray.from_arrays(pa.array(text_at, pa.int32()), records)


def split_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """The records of every text, in arrays of a few million characters or one longer text."""
    for batch in batches:
        texts, size = [], 0
        for value in batch:
            texts.append(value.as_py())
            size += len(texts[-1] or "")
            if size >= CHARACTERS:
                yield records_array(texts)
                texts, size = [], 0
        if texts:
            yield records_array(texts)


@F.arrow_udf(RECORDS_TYPE)
def csv_records(text: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Spark column: the records of each CSV text (header first)."""
    return split_batches(text)
