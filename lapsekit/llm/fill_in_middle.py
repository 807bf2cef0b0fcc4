"""Fill-in-the-middle training texts through a piece table.

A document becomes a table of pieces: ranges of immutable buffers, the text
itself and the three marks. Two cuts split the text's piece in three, each
behind its mark, and an arrangement only permutes the pieces. Hashes run over
the pieces one after the other. The way back cuts an output at its marks and
applies the inverse permutation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.common import pieces, texts
from lapsekit.sources.tables import read_table

#: Marks of prefix, middle and suffix, in the order of the text.
MARKS = b"<P>", b"<M>", b"<S>"
#: Places in the output of (mark, prefix, mark, middle, mark, suffix), for each arrangement.
ARRANGEMENTS = {"psm": (0, 1, 4, 5, 2, 3), "spm": (4, 5, 0, 1, 2, 3)}
PLAIN = "plain"


class Piece(NamedTuple):
    """Bytes ``start`` to ``stop`` of a buffer that never changes."""

    buffer: bytes
    start: int
    stop: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """The pieces before and after the byte ``at`` of the buffer."""
        return self._replace(stop=at), self._replace(start=at)


def whole(buffer: bytes) -> Piece:
    return Piece(buffer, 0, len(buffer))


def joined(table: list[Piece]) -> bytes:
    return b"".join(memoryview(p.buffer)[p.start : p.stop] for p in table)


def digest(table: list[Piece]) -> str:
    """SHA-256 of the pieces' bytes, read where they are."""
    state = hashlib.sha256()
    for p in table:
        state.update(memoryview(p.buffer)[p.start : p.stop])
    return state.hexdigest()


def arranged(text: bytes, first: int, second: int, form: str) -> list[Piece]:
    """The text cut at two byte positions, with marks, in the order of ``form``."""
    prefix, rest = whole(text).cut(first)
    middle, suffix = rest.cut(second)
    table = [p for mark, part in zip(MARKS, (prefix, middle, suffix)) for p in (whole(mark), part)]
    return [table[k] for k in ARRANGEMENTS[form]]


def original(output: bytes, form: str) -> list[Piece]:
    """The pieces of an output that make up its text, in the text's order."""
    rest = whole(output)
    if form == PLAIN:
        return [rest]
    order = ARRANGEMENTS[form]
    table = []
    for k in order[::2]:
        # The marks come in a known order, and no part holds one.
        at = output.index(MARKS[k // 2], rest.start)
        before, rest = rest.cut(at)
        mark, rest = rest.cut(at + len(MARKS[k // 2]))
        table += [before, mark]
    table = [*table[1:], rest]
    return [table[order.index(k)] for k in (1, 3, 5)]


def starts(text: bytes) -> np.ndarray:
    """Byte position of each code point, and the end."""
    points = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    return np.append(points, len(text))


def _draws(doc_id: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the id and the seed alone."""
    found = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(found[k : k + 8], 16) for k in range(0, 32, 8)]


FORMED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"


def fill_in_middle(documents: DataFrame, plain_percent: int = 10, spm_percent: int = 20, seed: int = 1) -> DataFrame:
    """Moves the middle of each text (doc_id, text) to its end, one row per input row.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``, the text as it is: so are ``plain_percent`` of the
    texts, empty ones, and those that hold a mark. Of the others,
    ``spm_percent`` are ``spm``. ``n``, ``prefix_chars`` and ``middle_chars``
    count code points; the last two are null for plain texts. Cuts and forms
    depend on doc_id and ``seed``, so rows that repeat an id are cut at places
    drawn from the same numbers. A null text is empty, and a null id draws
    numbers of its own.
    """

    def row(doc_id: int | None, text: bytes) -> tuple:
        points = starts(text)
        n = len(points) - 1
        one, two, three, four = _draws(doc_id, seed)
        if not text or any(mark in text for mark in MARKS) or three % 100 >= 100 - plain_percent:
            return doc_id, n, PLAIN, None, None, text, digest([whole(text)])
        first, second = sorted((one % (n + 1), two % (n + 1)))
        form = "spm" if four % 100 < spm_percent else "psm"
        table = arranged(text, int(points[first]), int(points[second]), form)
        return doc_id, n, form, first, second - first, joined(table), digest(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
        for batch in pieces(batches, "text"):
            rows = map(row, batch.column("doc_id").to_pylist(), texts(batch, "text"))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
            columns[5] = columns[5].cast(pa.string(), safe=False)
            yield pa.record_batch(columns, [field.split()[0] for field in FORMED.split(", ")])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, FORMED)


def restore_texts(formed: DataFrame) -> DataFrame:
    """Adds ``restored``, the text rebuilt from ``output`` and ``form`` alone, and its SHA-256 digest.

    A null output stays null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "output"):
            outputs, forms = batch.column("output").cast(pa.binary()).to_pylist(), batch.column("form").to_pylist()
            tables = [None if o is None else original(o, f) for o, f in zip(outputs, forms)]
            restored = pa.array([t and joined(t) for t in tables], pa.binary()).cast(pa.string(), safe=False)
            digests = pa.array([t and digest(t) for t in tables], pa.string())
            yield batch.append_column("restored", restored).append_column("restored_sha256", digests)

    added = [F.lit(None).cast("string").alias(name) for name in ("restored", "restored_sha256")]
    return formed.mapInArrow(run, formed.select("*", *added).schema)


def document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Forms all documents, rebuilds their texts from the outputs and returns both digests."""
    formed = fill_in_middle(read_table(spark, folder, "documents"))
    return restore_texts(formed).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"
    )
