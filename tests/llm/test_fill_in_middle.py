"""Fill-in-the-middle texts against cutting strings, and the way back."""

import hashlib

from lapsekit.llm.fill_in_middle import fill_in_middle, restore_texts

TEXTS = [
    "plain words in a row", "ünïcödé 漢字 🙂 text " * 3, "<", "<<<PSM>>>", "holds <M> itself", "x", "", None, "long " * 60_000,
    "á b\r\n\x00 c", "<P", "S>M>P>",
]


def expected(doc_id, text):
    text = text or ""
    h = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    a, b, c, d = (int(h[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 90:
        return len(text), "plain", None, None, text
    i, j = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    parts = {"P": text[:i], "M": text[i:j], "S": text[j:]}
    form = "spm" if d % 100 < 20 else "psm"
    return len(text), form, i, j - i, "".join(f"<{m}>{parts[m]}" for m in ("SPM" if form == "spm" else "PSM"))


def test_outputs_equal_cut_strings_and_restore(spark):
    rows = [(k, TEXTS[k % len(TEXTS)], "clash") for k in range(20 * len(TEXTS))]
    table = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, output string")
    found = restore_texts(fill_in_middle(table)).collect()
    assert len(found) == len(rows) + 3
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = TEXTS[r.doc_id % len(TEXTS)] or ""
        n, form, prefix, middle, output = expected(r.doc_id, text)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == (n, form, prefix, middle, output)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored == text and r.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_shares_of_forms_are_parameters(spark):
    table = spark.range(200).selectExpr("id doc_id", "'some text' text")
    assert {r.form for r in fill_in_middle(table, plain_percent=0, spm_percent=100).select("form").collect()} == {"spm"}
    assert {r.form for r in fill_in_middle(table, plain_percent=100).select("form").collect()} == {"plain"}


def test_missing_ids_and_empty_tables(spark):
    table = spark.createDataFrame([(None, "text without an id"), (None, None)], "doc_id long, text string")
    assert [r.restored for r in restore_texts(fill_in_middle(table)).orderBy("n").collect()] == ["", "text without an id"]
    assert restore_texts(fill_in_middle(table.limit(0))).count() == 0
