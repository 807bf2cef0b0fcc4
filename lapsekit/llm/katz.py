"""Log probabilities of texts under a Katz backoff model of their own corpus.

Documents marked ``learn`` give the n-gram counts, and all documents are
scored. Texts are stored as blocks of word numbers. Each block asks for the
counts of the distinct n-grams it holds: the requests are dealt out by ranges of
the n-gram hash, so an n-gram costs one entry per block however often it occurs,
and each range sums its counts and answers every block. The answers are stored
tables, one row per block and range. The sums behind the backoff weights, one
for each history, travel the same way. A block then holds all that its tokens
need, and each token is scored by the recursion

    P(w | h) = d(c) c(h w) / c(h)        if h w was seen c times
             = backoff(h) P(w | h')      otherwise, h' being h without its first word

with Good-Turing discounts d. The weights make P(. | h) sum to one over the
known words and one class of unknown words.

Most long n-grams stand in one block only. A block learns this from the answers
for the shorter ones: if no other block has a pair of words, none has a triple
with it. It then counts such n-grams and weighs such histories by itself, and
only the shared ones travel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.common import pair_hashes, passing_table, pieces, stored, word_hashes
from lapsekit.sources.tables import read_table

#: Longest n-grams of the model.
ORDER = 3
#: Counts above this one are trusted as they are.
TRUSTED = 5
BLOCK_BYTES = 8 << 20
#: Passes in which blocks meet their answers, and requests their sums: only a part of them is shuffled at a time.
PASSES = 4
#: Hash of the token that ends each text, and of the history before the first word; no word holds a line break.
END, START = word_hashes([b"\n", b"\r"])

BLOCKS = "block long, doc_ids array<long>, learn array<boolean>, lengths array<int>, words binary, tokens binary"
REQUESTS = "level int, part int, block long, keys binary, amounts binary"
ANSWERS = "block long, level int, part int, answer binary, seen array<long>"
SCORES = "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


_compressor, _decompressor = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def pack(values: np.ndarray) -> bytes:
    """Compressed rows of numbers: first bytes together, then second ones and so on, as these are much alike."""
    return _compressor.compress(np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T))


def unpack(data: bytes, dtype: type, columns: int = 1) -> np.ndarray:
    """The rows that ``pack`` was given, flat if they have one column."""
    planes = np.frombuffer(_decompressor.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize * columns, -1)
    rows = np.ascontiguousarray(planes.T).view(dtype)
    return rows[:, 0] if columns == 1 else rows


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes and the place of each one among them, like ``np.unique``.

    Sorting the leading bits together with the positions is faster than finding an order; the rare hashes that these
    bits don't tell apart are left to ``np.unique``.
    """
    bits = np.uint64(max(1, len(hashes).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    order = (np.sort((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)) & low).astype(np.int64)
    found = hashes[order]
    if (found[1:] < found[:-1]).any():
        return np.unique(hashes, return_inverse=True)
    new = np.append(True, found[1:] != found[:-1])[: len(found)]
    place = np.empty(len(hashes), np.int64)
    place[order] = np.cumsum(new) - 1
    return found[new], place


def discounts(counts: np.ndarray) -> np.ndarray:
    """Share of itself that an n-gram seen 0, 1, 2... times keeps, from the numbers of n-grams seen 1, 2... times.

    Where the counts are too few or too uneven for Good-Turing's estimate, a
    constant is taken off the count instead.
    """
    n = np.concatenate([[0.0], counts[: TRUSTED + 1]])
    constant = (n[1] + 1) / (n[1] + 2 * n[2] + 2)
    kept = np.ones(TRUSTED + 2)
    tail = (TRUSTED + 1) * n[TRUSTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, TRUSTED + 1):
        good_turing = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if n[r] and tail < 1 else 0.0
        kept[r] = good_turing if 0 < good_turing < 1 else (r - constant) / r
    return kept


class Counts:
    """Totals of one n-gram length: how many n-grams were seen 1, 2... times, tokens and distinct n-grams."""

    def __init__(self, seen: list[int]):
        self.of_counts, self.tokens, self.distinct = np.array(seen[:-2], float), seen[-2], seen[-1]
        self.kept = discounts(self.of_counts)

    def discounted(self, count: np.ndarray) -> np.ndarray:
        """Counts after the discount."""
        return count * self.kept[np.minimum(count, TRUSTED + 1)]


NOTHING = Counts([0] * (TRUSTED + 3))


def tally(counts: np.ndarray) -> list[int]:
    """What ``Counts`` needs to know of distinct n-grams with these counts."""
    seen = counts[counts > 0]
    return [*np.bincount(np.minimum(seen, TRUSTED + 2), minlength=TRUSTED + 3)[1:-1].tolist(), int(seen.sum()), len(seen)]


def weigh(sums: np.ndarray) -> np.ndarray:
    """(total, backoff weight) of histories from their sums of counts, discounted counts and lower probabilities."""
    count, kept, lower = sums.T[:3]
    # Where no count was discounted, half a count is still left for unseen words.
    total = np.maximum(count, kept + 0.5)
    return np.stack([total, np.where(count > 0, (1 - kept / total) / np.maximum(1 - lower, 1e-12), 1.0)], axis=1)


class Block:
    """One row of the blocks table, with the answers that it has received."""

    def __init__(self, row: dict, answers: pa.Table | None = None):
        self.row, self.lengths = row, np.array(row["lengths"])
        self.words, self.tokens = unpack(row["words"], np.uint64), unpack(row["tokens"], np.int32)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.learn = np.repeat(np.array(row["learn"], float), self.lengths)
        self.grams = [self.words[self.tokens]]
        for _ in range(1, ORDER):
            history = np.roll(self.grams[-1], 1)
            history[self.starts] = START
            self.grams.append(pair_hashes(history, self.grams[0]))
        self.found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.counted: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        self.known_shared: dict[int, np.ndarray] = {}
        self.scored: dict[int, np.ndarray] = {}
        self.answers: dict[int, list[tuple[int, bytes]]] = {}
        for a in answers.select(["level", "part", "answer"]).to_pylist() if answers else []:
            self.answers.setdefault(a["level"], []).append((a["part"], a["answer"]))

    def distinct(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct n-grams of length ``level``, or histories of ``-level``-grams, and the place of each token's own."""
        if level not in self.found:
            if level == 1:
                keys, place = np.unique(self.words, return_inverse=True)
                place = place[self.tokens]
            elif level > 1:
                keys, place = distinct_hashes(self.grams[level - 1])
            else:
                # A history is the shorter n-gram that ends one token earlier.
                keys, place = self.distinct(-level - 1)
                place = np.roll(place, 1)
                place[self.starts] = len(keys)
                keys = np.append(keys, START)
                used = np.flatnonzero(np.bincount(place, minlength=len(keys)))
                used = used[np.argsort(keys[used], kind="stable")]
                rank = np.zeros(len(keys), np.int64)
                rank[used] = np.arange(len(used))
                keys, place = keys[used], rank[place]
            self.found[level] = keys, place
        return self.found[level]

    def positions(self, level: int) -> np.ndarray:
        """A token for each distinct key of a level."""
        keys, place = self.distinct(level)
        out = np.zeros(len(keys), np.int64)
        out[place] = np.arange(len(place))
        return out

    def answer(self, level: int, dtype: type, columns: int = 1) -> np.ndarray:
        """What the sorted distinct shared keys of a level got, in their order."""
        nothing = np.empty((0, columns) if columns > 1 else 0, dtype)
        return np.concatenate([nothing, *(unpack(x, dtype, columns) for _, x in sorted(self.answers.get(level, [])))])

    def shared(self, level: int) -> np.ndarray:
        """Which distinct keys of a level other blocks may have too."""
        if level not in self.known_shared:
            position, shorter = self.positions(level), abs(level) - 1
            if shorter < 2:
                return np.ones(len(position), bool)
            known = ~self.counts(shorter)[2][self.distinct(shorter)[1]]
            before = np.roll(known, 1)
            before[self.starts] = True
            self.known_shared[level] = (before & known if level > 0 else before)[position]
        return self.known_shared[level]

    def counts(self, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count of each distinct n-gram, whether this block speaks for it, and whether no other block has it."""
        if level not in self.counted:
            shared, got = self.shared(level), self.answer(level, np.int64)
            count = np.bincount(self.distinct(level)[1], weights=self.learn, minlength=len(shared)).astype(np.int64)
            speaks, alone = np.ones(len(shared), bool), ~shared
            count[shared], speaks[shared], alone[shared] = np.abs(got) >> 1, got < 0, np.abs(got) & 1
            self.counted[level] = count, speaks, alone
        return self.counted[level]

    def history_sums(self, order: int, counts: dict[int, Counts]) -> np.ndarray:
        """This block's part of what ``weigh`` needs for each history of its ``order``-grams, and whether it needs the weight."""
        (keys, place), position = self.distinct(-order), self.positions(order)
        count, speaks, _ = self.counts(order)
        wanted = np.bincount(place[position], weights=count == 0, minlength=len(keys)) > 0
        own = speaks & (count > 0)
        position, count = position[own], count[own]
        columns = count, counts.get(order, NOTHING).discounted(count), self.probabilities(order - 1, counts)[position]
        sums = [np.bincount(place[position], weights=x, minlength=len(keys)) for x in columns]
        return np.stack([*sums, wanted], axis=1, dtype=np.float64)

    def weights(self, order: int, counts: dict[int, Counts]) -> np.ndarray:
        """(total, backoff weight) of each distinct history of ``order``-grams."""
        shared = self.shared(-order)
        out = np.empty((len(shared), 2))
        out[shared] = self.answer(-order, np.float64, 2)
        if not shared.all():
            out[~shared] = weigh(self.history_sums(order, counts)[~shared])
        return out

    def probabilities(self, order: int, counts: dict[int, Counts]) -> np.ndarray:
        """P(token | the ``order`` - 1 tokens before it) at each position."""
        if order not in self.scored:
            known = counts.get(order, NOTHING)
            seen = self.counts(order)[0][self.distinct(order)[1]]
            if order == 1:
                unknown = max(known.of_counts[0], 1) / (known.tokens + 1)
                r = np.arange(1, TRUSTED + 1)
                total = known.tokens - (known.of_counts[:TRUSTED] * r * (1 - known.kept[1 : TRUSTED + 1])).sum()
                found = np.where(seen > 0, (1 - unknown) * known.discounted(seen) / max(total, 1e-9), unknown)
            else:
                total, backoff = self.weights(order, counts)[self.distinct(-order)[1]].T
                found = np.where(seen > 0, known.discounted(seen) / total, backoff * self.probabilities(order - 1, counts))
            self.scored[order] = found
        return self.scored[order]


def _requests(level: int, block: int, keys: np.ndarray, amounts: np.ndarray, parts: int) -> Iterator[dict]:
    """Cuts sorted keys and their amounts into the hash ranges."""
    limits = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)
    edges = [0, *np.searchsorted(keys, limits).tolist(), len(keys)]
    for part, (a, b) in enumerate(zip(edges, edges[1:])):
        if b > a:
            # Steps between sorted keys have fewer bits than the keys.
            yield {"level": level, "part": part, "block": block, "keys": pack(np.diff(keys[a:b], prepend=np.uint64(0))), "amounts": pack(amounts[a:b])}


def _arrow(schema: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary(), "double": pa.float64()}
    types |= {f"array<{k}>": pa.list_(v) for k, v in types.items()}
    return pa.schema([(name, types[kind]) for name, kind in (field.split() for field in schema.split(", "))])


def _blocks(documents: DataFrame) -> DataFrame:
    """Whole texts as word numbers, about ``BLOCK_BYTES`` of text in a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(pieces(batches, "text", BLOCK_BYTES)):
            split = pc.ascii_split_whitespace(pc.ascii_lower(batch.column("text").fill_null("")))
            found, owner = split.flatten(), pc.list_parent_indices(split)
            full = pc.not_equal(found, "")
            coded = found.filter(full).dictionary_encode()
            lengths = np.bincount(owner.filter(full).to_numpy(), minlength=batch.num_rows) + 1
            hashes = np.append(word_hashes(coded.dictionary.cast(pa.binary()).to_pylist()), END)
            tokens = np.full(lengths.sum(), len(hashes) - 1, np.int32)
            inside = np.ones(len(tokens), bool)
            inside[np.cumsum(lengths) - 1] = False
            tokens[inside] = coded.indices.to_numpy()
            row = {"block": first + number, "doc_ids": batch.column("doc_id").to_pylist(), "learn": batch.column("learn").to_pylist()}
            row |= {"lengths": lengths.tolist(), "words": pack(hashes), "tokens": pack(tokens)}
            yield pa.RecordBatch.from_pylist([row], _arrow(BLOCKS))

    return documents.mapInArrow(run, BLOCKS)


def _asked_keys(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all requests one after the other, and where each request ends."""
    held = [np.cumsum(unpack(r["keys"], np.uint64), dtype=np.uint64) for r in rows]
    return np.concatenate(held), np.cumsum([len(x) for x in held])


def _total(asked: pa.Table) -> pa.Table:
    """Answers each block with the counts of its n-grams.

    An answer is twice the count, one more if only this block asked, and
    negative for the block that speaks for the n-gram. Rows without a block
    tell what blocks have counted by themselves.
    """
    rows = asked.to_pylist()
    if rows[0]["part"] < 0:
        seen = np.sum([unpack(r["amounts"], np.int64) for r in rows], axis=0)
        return pa.Table.from_pylist([{"level": rows[0]["level"], "part": -1, "seen": seen.tolist()}], _arrow(ANSWERS))
    keys, ends = _asked_keys(rows)
    amounts = np.concatenate([unpack(r["amounts"], np.int32) for r in rows])
    _, place = np.unique(keys, return_inverse=True)
    sums, blocks = np.bincount(place, weights=amounts).astype(np.int64), np.bincount(place)
    speaker = np.zeros(len(blocks), np.int64)
    speaker[place[::-1]] = np.arange(len(place))[::-1]
    answer = (2 * sums + (blocks == 1))[place]
    answer[speaker] *= -1
    out = []
    for r, own in zip(rows, np.split(answer, ends[:-1])):
        out.append({"block": r["block"], "level": r["level"], "part": r["part"], "answer": pack(own), "seen": tally(-own[own < 0] >> 1)})
    return pa.Table.from_pylist(out, _arrow(ANSWERS))


def _weigh_histories(asked: pa.Table) -> pa.Table:
    """Answers each block with (total, backoff weight) of its histories; weights that it doesn't need are zero."""
    rows = asked.to_pylist()
    keys, ends = _asked_keys(rows)
    amounts = np.concatenate([unpack(r["amounts"], np.float64, 4) for r in rows])
    _, place = np.unique(keys, return_inverse=True)
    answer = weigh(np.stack([np.bincount(place, weights=x) for x in amounts.T[:3]], axis=1))[place]
    answer[:, 1] *= amounts[:, 3]
    out = [
        {"block": r["block"], "level": r["level"], "part": r["part"], "answer": pack(own), "seen": None}
        for r, own in zip(rows, np.split(answer, ends[:-1]))
    ]
    return pa.Table.from_pylist(out, _arrow(ANSWERS))


def _answer(asked: pa.Table) -> pa.Table:
    return (_total if asked.column("level")[0].as_py() > 0 else _weigh_histories)(asked)


def _ask_short(blocks: DataFrame, parts: int) -> DataFrame:
    """Requests for the counts of words and pairs."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                for level in (1, 2):
                    keys, place = block.distinct(level)
                    amounts = np.bincount(place, weights=block.learn, minlength=len(keys)).astype(np.int32)
                    yield pa.RecordBatch.from_pylist(list(_requests(level, row["block"], keys, amounts, parts)), _arrow(REQUESTS))

    return blocks.mapInArrow(ask, REQUESTS)


def _with_answers(blocks: DataFrame, answers: DataFrame, ask: Callable[[Block], pa.Table], schema: str) -> list[DataFrame]:
    """What ``ask`` makes of each block with its answers, for one part of the blocks after the other."""
    run = lambda rows, received: ask(Block(rows.to_pylist()[0], received))
    own = lambda df, k: df.where(F.pmod(F.xxhash64("block"), F.lit(PASSES)) == k).groupBy("block")
    return [own(blocks, k).cogroup(own(answers.where("part >= 0"), k)).applyInArrow(run, schema) for k in range(PASSES)]


def _ask_long(order: int, counts: dict[int, Counts], parts: int) -> Callable[[Block], pa.Table]:
    """Requests for the counts of shared ``order``-grams, if there are any, and the weights of histories of the length below."""

    def ask(block: Block) -> pa.Table:
        rows = []
        if order <= ORDER:
            (keys, place), shared = block.distinct(order), block.shared(order)
            count = np.bincount(place, weights=block.learn, minlength=len(keys)).astype(np.int32)
            rows += _requests(order, block.row["block"], keys[shared], count[shared], parts)
            rows.append({"level": order, "part": -1, "amounts": pack(np.array(tally(count[~shared]), np.int64))})
        shared = block.shared(1 - order)
        sums = block.history_sums(order - 1, counts)[shared]
        rows += _requests(1 - order, block.row["block"], block.distinct(1 - order)[0][shared], sums, parts)
        return pa.Table.from_pylist(rows, _arrow(REQUESTS))

    return ask


def _totals(answers: DataFrame) -> dict[int, Counts]:
    seen = answers.where("level > 0").groupBy("level").agg(*(F.sum(F.col("seen")[k]).alias(f"n{k}") for k in range(TRUSTED + 3)))
    return {r.level: Counts(list(r)[1:]) for r in seen.collect()}


def score_texts(documents: DataFrame) -> DataFrame:
    """Scores rows (doc_id, text, learn) with the model of the rows marked ``learn``.

    Returns for each row doc_id, learn, n_tokens (words and one end), n_known
    (tokens that the model has seen), train_tokens, base_score and score: log10
    probabilities of the text by smoothed word frequencies and by the model.
    Null texts are empty, and a null ``learn`` is false. Without rows to learn
    from all words are unknown, with probability one.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    blocks = stored(_blocks(rows), "text-blocks")
    # A range of hash values gets about as much as a block sends.
    parts = max(1, blocks.count())
    answers = stored(_ask_short(blocks, parts).groupBy("level", "part").applyInArrow(_answer, ANSWERS), "ngram-answers")
    counts = _totals(answers)
    for order in range(3, ORDER + 2):
        with ExitStack() as requests:
            asked = [
                requests.enter_context(passing_table(part, "ngram-requests"))
                for part in _with_answers(blocks, answers, _ask_long(order, counts, parts), REQUESTS)
            ]
            asked = reduce(DataFrame.unionAll, asked)
            for k in range(PASSES):
                part = asked.where(F.pmod("part", F.lit(PASSES)) == k).groupBy("level", "part").applyInArrow(_answer, ANSWERS)
                answers = answers.unionAll(stored(part, "ngram-answers"))
        counts = _totals(answers)

    def score(block: Block) -> pa.Table:
        known, seen = counts.get(1, NOTHING), block.counts(1)[0][block.distinct(1)[1]]
        base = np.log10((seen + 0.5) / (known.tokens + 0.5 * (known.distinct + 1)))
        by_text = lambda x: np.add.reduceat(x, block.starts)
        columns = [block.row["doc_ids"], block.row["learn"], block.lengths, by_text((seen > 0).astype(np.int64))]
        columns += [np.full(len(block.lengths), known.tokens), by_text(base), by_text(np.log10(block.probabilities(ORDER, counts)))]
        schema = _arrow(SCORES)
        return pa.Table.from_arrays([pa.array(x, f.type) for x, f in zip(columns, schema)], schema=schema)

    return reduce(DataFrame.unionAll, [stored(part, "text-scores") for part in _with_answers(blocks, answers, score, SCORES)])


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents; a fifth of them, chosen by doc_id, is held out of the model."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scores = score_texts(read_table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("learn")))
    return scores.select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
