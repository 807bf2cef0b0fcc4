"""Toxicity by compression distance.

Two dictionaries for zstandard are put together from labelled documents, one of
words that are typical of toxic texts and one of ordinary words. Each word of a
text is a window: it is compressed with either dictionary, and the bytes that
the toxic one saves are its gain. How often each gain occurs in a text, weighed by a logistic model
fitted on other labelled documents, gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.common import pieces, stored, texts, words
from lapsekit.sources.tables import read_table

#: Labelled documents that the model is fitted on at most, half for the dictionaries and half for the weights.
FIT_ROWS = 20_000
DICTIONARY_BYTES = 100_000
THRESHOLD = 0.3
#: Gains are counted within these bounds.
LOWEST_GAIN, HIGHEST_GAIN = -1, 7
#: Follows each window and ends both dictionaries: zstandard finds no match in a block's last bytes.
TAIL = b" 0123456789 end of window "
#: Words whose gain a task remembers.
REMEMBERED = 400_000


class ToxicityModel:
    """Dictionaries and weights; ``gains`` and ``score`` need nothing else."""

    def __init__(self, toxic: bytes, ordinary: bytes, weights: np.ndarray | None = None):
        self.toxic, self.ordinary, self.weights = toxic, ordinary, weights
        self._compress, self._gains = None, {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compress": None, "_gains": {}}

    def _compressor(self, content: bytes):
        parameters = zstandard.ZstdCompressionParameters.from_level(
            12, dict_size=len(content), source_size=64, min_match=3, write_content_size=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS
        )
        return zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=parameters
        ).compress

    def gains(self, tokens: list[bytes]) -> np.ndarray:
        """Bytes that the toxic dictionary saves on each word."""
        if self._compress is None:
            self._compress = self._compressor(self.ordinary), self._compressor(self.toxic)
        known, (ordinary, toxic) = self._gains, self._compress
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(tokens).difference(known):
            window = b" " + word + TAIL
            known[word] = len(ordinary(window)) - len(toxic(window))
        return np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))

    def features(self, text: bytes) -> np.ndarray:
        """Roots of the share of words at each gain, whether there are high gains, and a constant."""
        gains = np.clip(self.gains(words(text)), LOWEST_GAIN, HIGHEST_GAIN) - LOWEST_GAIN
        counts = np.bincount(gains, minlength=HIGHEST_GAIN - LOWEST_GAIN + 1)
        high = np.log1p(counts[4 - LOWEST_GAIN :])
        return np.concatenate([np.sqrt(counts / max(len(gains), 1)), high, [1.0]])

    def score(self, text: bytes) -> float:
        """Probability that the text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic model by Newton's method; one label alone gives a constant near it."""
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        weights = weights + np.linalg.solve(hessian, x.T @ (y - p) - ridge * weights)
    return weights


def _pack(found: list[bytes]) -> bytes:
    """Dictionary content with the first words nearest to its end, where references are cheapest."""
    sizes = np.cumsum([len(w) + 1 for w in found]) if found else np.zeros(0)
    return b" ".join(reversed(found[: int(np.searchsorted(sizes, DICTIONARY_BYTES))])) + TAIL


def _features(documents: DataFrame, model: ToxicityModel, scored: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            values = [model.score(t) if scored else model.features(t) for t in texts(batch, "text")]
            yield batch.drop_columns(["text"]).append_column("_found", pa.array(values, pa.float64() if scored else pa.list_(pa.float64())))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields if f.name != "text")
    return documents.mapInArrow(run, f"{fields}, _found {'double' if scored else 'array<double>'}")


def fit_toxicity(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fits the model on rows (key, text, toxic), of which it uses ``fit_rows`` at most.

    Rows without a label are left out, and of rows that share a key one is used. Without toxic or ordinary rows the
    dictionaries are empty and every score is near the share of toxic rows,
    which counts as 0 without any labelled row.
    """
    chosen = (
        labelled.where("toxic is not null").select("key", F.xxhash64("key").alias("order")).distinct().orderBy("order").limit(fit_rows)
    )
    rows = stored(
        labelled.where("toxic is not null").join(chosen, "key").dropDuplicates(["key"]).select("text", F.col("toxic").cast("int").alias("toxic"), (F.col("order") % 2 == 0).alias("first")),
        "labelled-texts",
    )

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            counts = {}
            for text, toxic in zip(texts(batch, "text"), batch.column("toxic").to_pylist()):
                for word in set(words(text)):
                    counts.setdefault(word, [0, 0])[toxic > 0] += 1
            ordinary, bad = zip(*counts.values()) if counts else ((), ())
            yield pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(bad, pa.int64()), pa.array(ordinary, pa.int64())], ["word", "bad", "ordinary"])

    counts = stored(
        rows.where("first").select("text", "toxic").mapInArrow(distinct_words, "word binary, bad long, ordinary long")
        .groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("ordinary").alias("ordinary")),
        "word-counts",
    )
    total = rows.where("first").agg(F.sum("toxic"), F.count("*")).first()
    n_bad, n_ordinary = max(total[0] or 0, 1), max(total[1] - (total[0] or 0), 1)
    ratio = (F.col("bad") / n_bad) / ((F.col("ordinary") + 0.5) / n_ordinary)
    top = lambda df, *order: [bytes(r.word) for r in df.orderBy(*order).limit(DICTIONARY_BYTES // 2).select("word").collect()]
    toxic = top(counts.where((F.col("bad") >= 2) & (ratio >= 4)), (ratio * F.sqrt("bad")).desc(), "word")
    ordinary = top(counts.where(ratio <= 2), F.col("ordinary").desc(), "word")
    model = ToxicityModel(_pack(toxic), _pack(ordinary))

    known = _features(rows.where("not first").select("toxic", "text"), model, scored=False).toArrow()
    y = known.column("toxic").to_numpy().astype(float)
    if len(y):
        model.weights = fit_logistic(np.array(known.column("_found").to_pylist()), y)
    else:
        model.weights = np.append(np.zeros(len(model.features(b"")) - 1), -30.0)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replaces ``text`` by ``score``, from 0 to 1; null texts count as empty.

    Other columns stay, but for one that is named ``score`` already. Rows that repeat are scored alike.
    """
    return _features(documents.drop("score"), model, scored=True).withColumnRenamed("_found", "score")


def held_out(doc_id: str) -> Column:
    """Whether a document's label is kept from the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit_on_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fits the model on the labelled documents that aren't held out."""
    known = labels.where(~held_out("doc_id")).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return fit_toxicity(documents.join(known, "doc_id").select(F.col("doc_id").alias("key"), "text", "toxic"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document; texts that score ``THRESHOLD`` or more are predicted toxic."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_on_labels(documents, read_table(spark, folder, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
