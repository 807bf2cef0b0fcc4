"""Finds benchmark items in training documents.

The test items are indexed by their words. Every passage of every document is a
BM25 query against that index. As in block-max WAND, items stand in blocks that
keep the largest weight of each word, and a block is opened only where the
maxima of a passage's words reach the threshold; no item above the threshold is
lost. Items found this way are verified: the passage has to hold the word
sequences of the item's question and of its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.common import pieces, plain_words, stored, texts
from lapsekit.sources.tables import read_table

K1, B = 1.2, 0.75
BLOCKS = 64
#: Items of one index at most; more items are searched index by index.
ITEMS_PER_INDEX = 20_000
#: Share of an item's own BM25 score that a passage has to reach.
THRESHOLD = 0.5
#: Share of word sequences of the question, and of the answer, that a passage has to hold.
OVERLAP = 0.5
SEQUENCE_WORDS = 3

LEAKS = pa.schema(
    [("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]
)


def sequences(tokens: list[bytes]) -> set[tuple[bytes, ...]]:
    """Runs of ``SEQUENCE_WORDS`` words; shorter texts are one run."""
    size = min(SEQUENCE_WORDS, len(tokens))
    return set(zip(*(tokens[k:] for k in range(size)))) if size else set()


class Collection(NamedTuple):
    """What BM25 weights depend on besides an item's own words, taken over all items."""

    items: int
    mean_words: float
    most_words: int


class ItemIndex:
    """BM25 weights of test items, as shares of each item's own score.

    ``frequencies`` tells for each word of the items how many items of the whole ``collection`` hold it.
    """

    def __init__(self, items: list[tuple[int, str, str | None]], frequencies: dict[bytes, int], collection: Collection):
        parsed = [(i, plain_words((q or "").encode()), plain_words((a or "").encode())) for i, q, a in items]
        parsed = sorted((x for x in parsed if x[1] or x[2]), key=lambda x: x[0])
        self.ids = [i for i, _, _ in parsed]
        self.parts = [(q, a) for _, q, a in parsed]
        self.terms: dict[bytes, int] = {}
        counts = []
        for q, a in self.parts:
            own: dict[int, int] = {}
            for word in q + a:
                term = self.terms.setdefault(word, len(self.terms))
                own[term] = own.get(term, 0) + 1
            counts.append(own)
        lengths = np.array([sum(c.values()) for c in counts], float)
        #: Every run as long as the longest item lies in one passage.
        self.step = collection.most_words
        df = np.array([frequencies[word] for word in self.terms], float)
        idf = np.log1p((collection.items - df + 0.5) / (df + 0.5))
        self.weights = []
        self.per_block = -(-len(counts) // BLOCKS) or 1
        # The last row stands for words outside the index.
        self.maxima = np.zeros((len(self.terms) + 1, BLOCKS), np.float32)
        for k, own in enumerate(counts):
            terms, tf = np.array(list(own)), np.array(list(own.values()), float)
            weight = idf[terms] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[k] / collection.mean_words))
            weight /= weight.sum()
            self.weights.append((terms, weight))
            block = k // self.per_block
            self.maxima[terms, block] = np.maximum(self.maxima[terms, block], weight)

    def passages(self, tokens: list[bytes]) -> np.ndarray:
        """Sorted term numbers of the text's passages, which overlap by half; repeated words count once."""
        outside, step = len(self.terms), self.step
        found = np.fromiter((self.terms.get(w, outside) for w in tokens), np.int32, len(tokens))
        rows = max(-(-len(found) // step) - 1, 1)
        padded = np.full((rows + 1) * step, outside, np.int32)
        padded[: len(found)] = found
        halves = padded.reshape(-1, step)
        out = np.sort(np.hstack([halves[:-1], halves[1:]]), axis=1)
        out[:, 1:][out[:, 1:] == out[:, :-1]] = outside
        return out

    def search(self, text: bytes) -> Iterator[tuple[int, float, float, float | None]]:
        """(item, score, question overlap, answer overlap) of each verified item of a text."""
        tokens = plain_words(text)
        if not tokens or not self.ids:
            return
        best: dict[int, tuple[float, float, float | None]] = {}
        passages = self.passages(tokens)
        for first in range(0, len(passages), 64):
            part = passages[first : first + 64]
            for row, block in np.argwhere(self.maxima[part].sum(axis=1) >= THRESHOLD - 1e-4):
                held = None
                for k in range(block * self.per_block, min((block + 1) * self.per_block, len(self.ids))):
                    terms, weight = self.weights[k]
                    score = float(weight[np.isin(terms, part[row])].sum())
                    if score < THRESHOLD or score <= best.get(k, (0.0,))[0]:
                        continue
                    start = (first + row) * self.step
                    held = held or sequences(tokens[start : start + 2 * self.step])
                    question, answer = (self._overlap(x, held, tokens[start : start + 2 * self.step]) for x in self.parts[k])
                    if min(x for x in (question, answer) if x is not None) >= OVERLAP:
                        best[k] = score, question, answer
        for k, found in best.items():
            yield self.ids[k], *found

    @staticmethod
    def _overlap(part: list[bytes], held: set[tuple[bytes, ...]], passage: list[bytes]) -> float | None:
        own = sequences(part)
        if not own:
            return None
        if len(part) < SEQUENCE_WORDS:
            return float(any(part == passage[k : k + len(part)] for k in range(len(passage))))
        return len(own & held) / len(own)


def split_items(benchmark: DataFrame) -> DataFrame:
    """(item_id, question, answer) from (item_id, text): the last sentence is the answer if there are several."""
    pattern = r"(?s)^(.*[.!?])\s+(\S.*)$"
    answer = F.regexp_extract("text", pattern, 2)
    return benchmark.select(
        "item_id",
        F.when(answer != "", F.regexp_extract("text", pattern, 1)).otherwise(F.col("text")).alias("question"),
        F.when(answer != "", answer).alias("answer"),
    )


def _item_words(items: DataFrame) -> DataFrame:
    """(index_no, words, length) of each item that has words, ``words`` without repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [plain_words(q) + plain_words(a) for q, a in zip(texts(batch, "question"), texts(batch, "answer"))]
            columns = [batch.column("index_no"), pa.array([sorted(set(w)) for w in found], pa.list_(pa.binary())), pa.array(map(len, found), pa.int32())]
            yield pa.record_batch(columns, ["index_no", "words", "length"])

    return items.select("index_no", "question", "answer").mapInArrow(run, "index_no int, words array<binary>, length int").where("length > 0")


def find_leaks(documents: DataFrame, items: DataFrame, items_per_index: int = ITEMS_PER_INDEX) -> DataFrame:
    """Rows (doc_id, item_id, score, question_overlap, answer_overlap), one per item and document row.

    ``items`` has item_id, question and answer. Items without words and
    documents with null or empty texts give no row. An overlap is null where
    the item lacks that part. An index holds about ``items_per_index`` items, so
    any number of them fits; the weights come from all items, so the result
    doesn't depend on it.
    """
    rows = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "question", "answer").distinct()
    n_indexes = -(-rows.count() // items_per_index) or 1
    rows = rows.withColumn("index_no", F.pmod(F.xxhash64("item_id"), F.lit(n_indexes)).cast("int"))
    item_words = stored(_item_words(rows), "item-words")
    count, mean, most = item_words.agg(F.count("*"), F.avg("length"), F.max("length")).first()
    collection = Collection(count, mean or 1.0, most or 1)
    held = item_words.select("index_no", F.explode("words").alias("word"))
    frequencies = stored(
        held.groupBy("word").agg(F.count("*").alias("n"), F.collect_set("index_no").alias("indexes")), "word-frequencies"
    )
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for number in range(n_indexes):
        part = [tuple(r) for r in rows.where(F.col("index_no") == number).drop("index_no").collect()]
        own = {bytes(r.word): r.n for r in frequencies.where(F.array_contains("indexes", number)).select("word", "n").collect()}
        index = documents.sparkSession.sparkContext.broadcast(ItemIndex(part, own, collection))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, "text"):
                leaks = [
                    dict(zip(LEAKS.names, (doc_id, *leak)))
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch, "text"))
                    for leak in index.value.search(text)
                ]
                yield pa.RecordBatch.from_pylist(leaks, LEAKS)

        leaks = documents.mapInArrow(run, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
        found = found.unionAll(leaks) if found else leaks
    return found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return find_leaks(read_table(spark, folder, "documents"), split_items(read_table(spark, folder, "benchmark")))
