"""Language model, token ids and toxicity on small made-up texts."""

import math
import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from lapsekit.llm import bpe, katz, toxicity

ODD = [None, "", "  \n ", "ÉCOLE naïve 漢字 <|endoftext|>", "x" * 70_000, "word " * 30_000, "same text", "same text"]


def _katz(rows, history, token):
    """P(token | history) straight from the formula; END closes each text."""
    texts = [["START"] * 2 + [*(t or "").lower().split(), "END"] for t in rows]
    n = len(history) + 1
    seen = Counter(tuple(t[k - n + 1 : k + 1]) for t in texts for k in range(2, len(t)))
    kept = katz.discounts(katz.np.array([sum(c == r for c in seen.values()) for r in range(1, 7)], float))
    after = {g[-1]: c for g, c in seen.items() if g[:-1] == history}
    cut = {w: c * kept[min(c, 6)] for w, c in after.items()}
    if not history:
        unknown = max(sum(c == 1 for c in after.values()), 1) / (sum(after.values()) + 1)
        return (1 - unknown) * cut[token] / sum(cut.values()) if token in cut else unknown
    if not after:
        return _katz(rows, history[1:], token)
    total = max(sum(after.values()), sum(cut.values()) + 0.5)
    if token in after:
        return cut[token] / total
    return (1 - sum(cut.values()) / total) / (1 - sum(_katz(rows, history[1:], w) for w in after)) * _katz(rows, history[1:], token)


def test_katz_scores_follow_the_formula_and_sum_to_one(spark):
    learned = ["a b c a b", "a b d", "b c b c a", "d d a", "A b", None, "e"] * 2 + ["f g"]
    others = ["a c z", "z z a b", "", "g", "d b c a b d"]
    rows = [(k, t, k < len(learned), k) for k, t in enumerate(learned + others)]
    found = katz.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score long")).collect()
    assert len(found) == len(rows)
    for r in found:
        tokens = ["START", "START", *(rows[r.doc_id][1] or "").lower().split(), "END"]
        expected = sum(math.log10(_katz(learned, tuple(tokens[k - 2 : k]), tokens[k])) for k in range(2, len(tokens)))
        assert r.score == pytest.approx(expected) and r.n_tokens == len(tokens) - 2
    vocabulary = {w for t in learned for w in (t or "").lower().split()} | {"END", "unknown"}
    for history in (("START", "START"), ("START", "a"), ("a", "b"), ("b", "c"), ("f", "g"), ("g", "a"), ("a", "never seen")):
        assert sum(_katz(learned, history, w) for w in vocabulary) == pytest.approx(1)


def test_distinct_hashes_equal_sorting():
    draw = katz.np.random.default_rng(1)
    for hashes in (draw.integers(0, 1 << 63, 5000), draw.integers(0, 9, 5000), draw.integers(0, 5000, 5000), [], [7]):
        # Only the last rows differ in their leading bits.
        hashes = katz.np.array([*hashes, *(x * 2**44 for x in range(50))], katz.np.uint64)
        for mine, plain in zip(katz.distinct_hashes(hashes), katz.np.unique(hashes, return_inverse=True)):
            assert (mine == plain).all()


def test_katz_scores_of_odd_tables(spark):
    schema = "doc_id long, text string, learn boolean"
    assert katz.score_texts(spark.createDataFrame([], schema)).count() == 0
    rows = katz.score_texts(spark.createDataFrame([(None, t, None) for t in ODD], schema)).collect()
    assert len(rows) == len(ODD) and all(r.train_tokens == 0 and r.n_known == 0 and r.score == 0 for r in rows)


def test_token_ids_equal_those_of_whole_texts(spark):
    shared = " ".join(f"Passage{k % 50} that, several documents share." for k in range(200))
    texts = [*ODD, shared, "before " + shared, shared + "after", "漢" * 3000]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    rows = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, token_ids int")
    for r in bpe.encode_documents(rows).collect():
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_toxicity_on_held_out_texts(spark):
    # Made up: harmless words stand for insults.
    rude, plain = [f"grumblefoo{k}x" for k in range(12)], [f"garden{k}" for k in range(300)]
    text = lambda k, bad: " ".join(rude[(k * 7 + j) % 12] if bad and j % 9 == 0 else plain[(k * 31 + j * j) % 300] for j in range(60))
    rows = [(k, text(k, k % 4 == 0), int(k % 4 == 0)) for k in range(800)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows[:600], "key long, text string, toxic int"))
    assert all((model.score(t.encode()) >= toxicity.THRESHOLD) == bool(y) for _, t, y in rows[600:])
    scored = toxicity.score_toxicity(
        spark.createDataFrame([(k, t, "clash", k) for k, t in enumerate(ODD)], "doc_id long, text string, score string, value long"), model
    ).collect()
    assert len(scored) == len(ODD) and all(0 <= r.score < toxicity.THRESHOLD and r.value == r.doc_id for r in scored)


def test_toxicity_without_labels(spark):
    model = toxicity.fit_toxicity(spark.createDataFrame([(1, "a b", None)], "key long, text string, toxic int"))
    assert model.score(b"") == model.score(b"a b") < 1e-9
