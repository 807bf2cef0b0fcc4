"""Chat formatting at token level.

Turns are encoded one by one, then spliced together with reserved ids that no
text can produce: ``OPEN role CLOSE text END`` for each turn. The loss mask
comes from prefix sums over the lengths of the parts. In the rendered text the
reserved ids appear as control strings; where a turn's own text contains such a
string, a backslash breaks it up, and ``unescape`` takes it out again.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits text into the pieces that the byte-level vocabulary encodes one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"

#: Control strings, by their place after the vocabulary's last id.
CONTROLS = ("<turn ", ">", "</turn>")
LOSS_ROLE = "assistant"

FORMAT_SCHEMA = (
    "conv_id long, n_turns long, token_ids array<int>, loss_starts array<int>, loss_ends array<int>, formatted string"
)


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level encoding of a rank file; any text decodes to itself."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def escape(text: str) -> str:
    """Doubles backslashes and breaks up control strings: ``</turn`` becomes ``<\\/turn``."""
    return re.sub(r"<(?=/?turn)|>", lambda m: m[0] + "\\" if m[0] == "<" else "\\>", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """Takes back ``escape``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def assemble(turns: list[tuple[list[int], list[int], bool]], first_reserved: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins encoded turns (role ids, text ids, learn) into ids and the spans under the loss mask."""
    lengths, parts, learn = [], [], []
    for role, text, learned in turns:
        for part, flag in (([first_reserved], False), (role, False), ([first_reserved + 1], False), (text, learned), ([first_reserved + 2], False)):
            parts.append(part)
            lengths.append(len(part))
            learn.append(flag)
    ends = np.cumsum(lengths, dtype=np.int32)
    flags = np.array(learn, bool)
    ids = np.fromiter((i for part in parts for i in part), np.int32, int(ends[-1]) if len(ends) else 0)
    return ids, (ends - np.array(lengths, np.int32))[flags], ends[flags]


def read_back(ids: np.ndarray, vocabulary: tiktoken.Encoding) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation, from its ids alone."""
    first = vocabulary.n_vocab
    text = lambda part: unescape(vocabulary.decode(part.tolist()))
    opens, closes, ends = (np.flatnonzero(ids == first + k) for k in range(3))
    return [(text(ids[a + 1 : b]), text(ids[b + 1 : c])) for a, b, c in zip(opens, closes, ends)]


def format_conversations(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, text).

    ``token_ids`` holds the assembled ids, ``loss_starts`` and ``loss_ends``
    the spans of assistant text in it, ``formatted`` the rendered text. Turns
    are ordered by turn number, then role and text; repeated rows stay. Null
    roles and texts are empty, a null conversation id is a conversation of
    its own. A conversation is one training example and has to fit a row.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    conversations = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoding(path)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                escaped = [(escape(t["role"]), escape(t["text"]), t["role"] == LOSS_ROLE) for t in row["turns"]]
                ids, starts, ends = assemble(
                    [(vocabulary.encode_ordinary(r), vocabulary.encode_ordinary(t), learned) for r, t, learned in escaped],
                    vocabulary.n_vocab,
                )
                rendered = "".join(f"{CONTROLS[0]}{r}{CONTROLS[1]}{t}{CONTROLS[2]}" for r, t, _ in escaped)
                rows.append((row["conv_id"], len(escaped), ids, starts, ends, rendered))
            columns = list(zip(*rows)) or [()] * 6
            kinds = (pa.int64(), pa.int64(), *[pa.list_(pa.int32())] * 3, pa.string())
            names = ["conv_id", "n_turns", "token_ids", "loss_starts", "loss_ends", "formatted"]
            yield pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

    return conversations.mapInArrow(run, FORMAT_SCHEMA)


def formatting_digests(formatted: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of turns and of text under the loss mask, both read back from the assembled ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoding(path)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                ids = np.array(row["token_ids"], np.int32)
                turns = read_back(ids, vocabulary)
                learned = "".join(
                    unescape(vocabulary.decode(ids[a:b].tolist())) for a, b in zip(row["loss_starts"], row["loss_ends"])
                )
                rows.append(
                    {
                        "conv_id": row["conv_id"],
                        "n_turns": len(turns),
                        "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                        "loss_chars": len(learned),
                        "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                        "formatted_chars": len(row["formatted"]),
                        "n_tokens": len(ids),
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, DIGESTS)

    return formatted.mapInArrow(
        run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long",
    )


DIGESTS = pa.schema(
    [
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_tokens", pa.int64()),
    ]
)
