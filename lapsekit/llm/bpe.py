"""BPE encoding that encodes content shared between documents once.

A rolling hash over the bytes of a text decides where it is cut, so a passage
that several documents share falls into the same chunks in each of them. A task
encodes each chunk once. A cut may split a word: the pieces around it are
joined and encoded again, over as many chunks as it takes to reach white space
on both sides, where this tokenizer's words can't depend on each other any
more. The result equals encoding each whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapsekit.llm.common import pieces, texts
from lapsekit.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Bits of the rolling hash that are zero at a cut: a chunk has 256 bytes on average.
CUT_BITS = 8
#: Words and chunks that a task remembers.
REMEMBERED_WORDS, REMEMBERED_CHUNKS = 600_000, 60_000

#: Letters that lower-casing and normalisation treat one by one, and marks that may follow them.
PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN_WORD = re.compile(rf"([{PLAIN_LETTERS}]+)([.,;:!?|%&$#*()]*)")

_TABLE = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)


def cuts(data: bytes) -> np.ndarray:
    """Positions at which the hash of the 16 bytes before them asks for a cut."""
    h = _TABLE[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8):
        h[width:] = h[width:] + (h[:-width] << np.uint32(width))
    return np.flatnonzero(h >> np.uint32(32 - CUT_BITS) == 0) + 1


class Encoder:
    """Encodes UTF-8 texts to int32 ids, and remembers words and chunks."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[bytes, bytes] = {}
        letters = [c for c in map(chr, range(256)) if PLAIN_WORD.fullmatch(c)]
        self.spelling = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes] | None] = {}

    def _learn(self, words: set[bytes]) -> None:
        """Encodes new words: the model alone does letters, the whole tokenizer marks and all other words."""
        new = [(w, w.decode()) for w in words.difference(self.words)]
        plain = [(w, found[1].lower(), found[2]) for w, text in new if (found := PLAIN_WORD.fullmatch(text))]
        marks = {m: m.encode() for _, _, m in plain}
        rest = {text: w for w, text in new if not PLAIN_WORD.fullmatch(text)} | marks
        for word, found in zip(rest.values(), self.tokenizer.encode_batch_fast(list(rest), add_special_tokens=False)):
            self.words[word] = array("i", found.ids).tobytes()
        tokenize, known = self.tokenizer.model.tokenize, {}
        for word, letters, mark in plain:
            if letters not in known:
                known[letters] = array("i", [t.id for t in tokenize(letters.translate(self.spelling))]).tobytes()
            self.words[word] = known[letters] + self.words[marks[mark]]

    @staticmethod
    def _split(chunk: bytes) -> tuple[bytes, list[bytes], bytes] | None:
        """Piece before the first white space, whole words, piece after the last; None without white space."""
        parts = chunk.split()
        if len(parts) == 1 and len(parts[0]) == len(chunk):
            return None
        head = parts.pop(0) if parts and not chunk[:1].isspace() else b""
        tail = parts.pop() if parts and not chunk[-1:].isspace() else b""
        return head, parts, tail

    def encode(self, batch: list[bytes]) -> list[bytes]:
        """The ids of each text as int32 bytes."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        if len(self.chunks) > REMEMBERED_CHUNKS:
            self.chunks.clear()
        chunked = []
        for text in batch:
            ends = [0, *cuts(text).tolist(), len(text)] if text else []
            chunked.append([text[a:b] for a, b in zip(ends, ends[1:]) if b > a])

        new = {c: self._split(c) for c in {c for chunks in chunked for c in chunks}.difference(self.chunks)}
        self._learn({w for found in new.values() if found for w in found[1]})
        for chunk, found in new.items():
            self.chunks[chunk] = found and (found[0], b"".join(map(self.words.__getitem__, found[1])), found[2])

        # The pieces around each cut, joined up to the next white space.
        joined, order = set(), []
        for chunks in chunked:
            parts, open_pieces = [], []
            for chunk in chunks:
                found = self.chunks[chunk]
                if found is None:
                    open_pieces.append(chunk)
                    continue
                word = b"".join([*open_pieces, found[0]])
                parts.append((word, found[1]))
                joined.add(word)
                open_pieces = [found[2]]
            word = b"".join(open_pieces)
            parts.append((word, b""))
            joined.add(word)
            order.append(parts)
        self._learn(joined)
        return [b"".join([x for word, core in parts for x in (self.words[word], core)]) for parts in order]


class Decoder:
    """Decodes ids, special ones included."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        # Without a decoder of its own, a tokenizer puts blanks between its tokens.
        self.tokens = None if self.tokenizer.decoder else [self.tokenizer.id_to_token(i) for i in range(size)]

    def decode(self, ids: np.ndarray) -> str:
        if self.tokens is None:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def _vocabulary_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Columns (doc_id, token_ids, decoded), one row per input row.

    ``token_ids`` are those of the whole text without added special tokens,
    ``decoded`` is the text that they decode to. Null and empty texts have no
    ids. Texts are never cut off, and other columns are left out.
    """
    path = _vocabulary_path(tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(path), Decoder(path)
        for batch in pieces(batches, "text", 4 << 20):
            encoded = encoder.encode(texts(batch, "text"))
            offsets = np.cumsum([0, *(len(x) // 4 for x in encoded)], dtype=np.int32)
            ids = np.frombuffer(b"".join(encoded), np.int32)
            decoded = [decoder.decode(ids[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)), pa.array(decoded, pa.string())],
                ["doc_id", "token_ids", "decoded"],
            )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, token_ids array<int>, decoded string"
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded text."""
    return encode_documents(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
