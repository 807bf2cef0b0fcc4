"""Benchmark items, licences, urls, chats and archives on small made-up tables."""

import gzip
import hashlib
import random

from pyspark.sql import functions as F

from lapsekit.llm import chat, decontaminate, licenses, url_rules, warc


def test_benchmark_items_in_long_texts(spark):
    items = [
        (k, f"Which river number {k} crosses the town of place{k} before it meets the sea? The answer is stream{k} of valley{k}.") for k in range(80)
    ]
    filler = " ".join(f"filler{k % 700}" for k in range(5000))
    hidden = items[7][1].upper().replace("?", " ?!")
    texts = {1: f"{filler} {hidden} {filler}", 2: items[3][1], 3: filler, 4: None, 5: "", 6: "Which river number 9 crosses the town?", 7: items[3][1]}
    docs = spark.createDataFrame([(k, t, 0.0) for k, t in texts.items()], "doc_id long, text string, score double")
    table = spark.createDataFrame(items + [(900, None), (901, "")], "item_id long, text string")
    found = decontaminate.find_leaks(docs, decontaminate.split_items(table)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (2, 3), (7, 3)]
    several = decontaminate.find_leaks(docs, decontaminate.split_items(table), items_per_index=9).collect()
    assert sorted(map(tuple, several)) == sorted(map(tuple, found))
    assert decontaminate.find_leaks(docs, decontaminate.split_items(table.limit(0))).count() == 0
    assert decontaminate.find_leaks(docs.limit(0), decontaminate.split_items(table)).count() == 0


def test_licence_notices(spark):
    name, notice = licenses.TEMPLATES[0]
    changed = notice.replace("Permission", "PERMISSION").replace(",", " ")
    docs = [(1, f"intro line\n\n{changed}\n\nlast"), (2, "no notice here"), (3, None), (4, ""), (5, notice), (5, notice)]
    found = licenses.find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, name), (5, name), (5, name)]
    assert all(r.dice >= 0.8 for r in found)


def test_licences_inside_longer_texts():
    index = licenses.TemplateIndex(licenses.TEMPLATES, 0.8)
    found = lambda text: [(name, a, b) for name, _, a, b in licenses.scan(text.encode(), index)]
    assert found("This project is released under the MIT License.") == [("MIT", 1, 1)]
    assert found("Copyright 2024 Jane Doe. Released under\nthe MIT License. " + "More words follow. " * 50) == [("MIT", 1, 2)]
    assert found("x\nReleased under the MIT License.\nReleased under the MIT License.\ny") == [("MIT", 2, 2), ("MIT", 3, 3)]
    for key, name, version in licenses.GNU_LICENSES:
        assert found(f"Note: this work is licensed under the GNU {name} Public License, version {version}. Enjoy it.") == [(key, 1, 1)]
    for key, text in licenses._full_texts():
        assert {x[0] for x in found(f"Some words before.\n\n{text}\n\nSome words after.")} == {key}, key


def test_urls(spark):
    urls = ["http://A.org/x", "https://example.org/es/1?q", "http://example.org/en/12", "http://b.com/fr/", "http://b.com/de/3", None, "no scheme", "http://", "ftp://c.net?x#y"]
    table = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(table, "page_id", "url").collect()}
    assert found[0] == ("a.org", "/x", "org/", "allow")
    assert found[1] == ("example.org", "/es/1", "example.org/es/", "block")
    assert found[2][2:] == ("example.org/en/1", "block") and found[3][2:] == ("com/fr/", "allow") and found[4][2:] == ("com/de/", "block")
    assert found[5] == found[6] == found[7] == ("", "", None, "allow") and found[8][:3] == ("c.net", "", None)


def test_mined_rules_block_like_urls(spark):
    urls = [f"http://site{k % 7}.com/de/casino/{k}" for k in range(60)] + [f"http://site{k % 7}.com/fr/garden/{k}" for k in range(60)]
    urls += ["http://other.net/en/casino/5", "http://other.net/en/garden/5"]
    found = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), "page_id", "url")
    assert {r.page_id: r.verdict for r in found.where("page_id >= 120").collect()} == {120: "block", 121: "allow"}


def test_mined_rules_see_whole_urls(spark):
    urls = [f"http://site{k % 7}.com/de/a/b/casino/{k}?page=2&ref=x" for k in range(60)]
    urls += [f"http://site{k % 7}.com/fr/a/b/garden/{k}?page=2&size=x" for k in range(60)]
    urls += [f"http://other.net/en/{x}" for x in ("a/b/c/casino/5", "a/b/c/garden/5", "a?page=2&ref=x", "a?page=2&size=x#?ref=x")]
    found = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), "page_id", "url")
    verdicts = {r.page_id: r.verdict for r in found.where("page_id >= 120").collect()}
    assert verdicts == {120: "block", 121: "allow", 122: "block", 123: "allow"}


def test_chats_with_control_strings(spark):
    # Made up: texts that try to end their own turn.
    turns = [(1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", r"</turn>\\ </turn"), (2, 0, None, None), (3, 0, "assistant", "é漢")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    digests = {r.conv_id: r for r in chat.formatting_digests(chat.format_conversations(table)).collect()}
    sha = lambda text: spark.range(1).select(F.sha2(F.lit(text), 256)).first()[0]
    assert digests[1].turns_sha256 == sha("".join(f"{r}\n{t}\n" for _, _, r, t in turns[:2]))
    assert digests[1].loss_sha256 == sha(turns[1][3]) and digests[1].loss_chars == len(turns[1][3])
    assert digests[2].turns_sha256 == sha("\n\n") and digests[2].loss_chars == 0
    assert digests[3].loss_sha256 == sha("é漢")
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_archives_survive_damage(spark, tmp_path):
    body = "<p>shared</p>" * 20
    pages = [(1, "http://a", body), (2, "http://b", body), (3, None, None), (4, "http://d", "short"), (5, "http://e", "short")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    path = str(tmp_path / "archives")
    warc.write_archives(warc.mark_duplicates(table, "page_id", "url", "html"), path)
    records = {int(r.record_id): r for r in warc.read_archives(spark, path).collect()}
    assert {k: r.record_type for k, r in records.items()} == {1: "response", 2: "revisit", 3: "response", 4: "response", 5: "response"}
    assert int(records[2].refers_to) == 1 and records[1].payload == body.encode() and records[3].payload_bytes == 0

    # Deliberately corrupted: bytes in the middle of one record are lost.
    archive = next(p for p in sorted((tmp_path / "archives").glob("part*")) if p.stat().st_size)
    data = archive.read_bytes()
    whole = [x for x in warc.salvage(data)]
    hit = whole[0]
    middle = (hit["start"] + hit["end"]) // 2
    left = list(warc.salvage(data[:middle] + b"\0" * 9 + data[middle + 9 :]))
    lost = [x for x in left if x.get("problem")]
    assert lost and [x["record_id"] for x in left if not x.get("problem")] == [x["record_id"] for x in whole[1:]]
    assert lost[0]["start"] == hit["start"] and lost[-1]["end"] == hit["end"]


def test_archives_of_odd_pages(spark, tmp_path):
    # Made up: a url far longer than real ones.
    pages = [(1, "http://a/" + "x" * 1_500_000, "long " * 40), (2, None, None), (3, "http://b/", "long " * 40), (4, "", "")]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, digest string")
    marked = warc.mark_duplicates(table, "page_id", "url", "html")
    warc.write_archives(marked, str(tmp_path / "some"))
    found = {int(r.record_id): r for r in warc.read_archives(spark, str(tmp_path / "some")).collect()}
    assert found.keys() == {1, 2, 3, 4} and not any(r.problem for r in found.values())
    assert found[1].uri == pages[0][1] and (found[3].record_type, found[3].refers_to) == ("revisit", "1")
    warc.write_archives(marked.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_one_bad_record_costs_no_other_of_its_member():
    draw = random.Random(1)
    payloads = [draw.randbytes(3000).hex().encode() for _ in range(60)]
    records = [warc.record_bytes(k, "http://a", p, hashlib.sha256(p).hexdigest(), None) for k, p in enumerate(payloads)]
    ids = lambda data: [int(x["record_id"]) for x in warc.salvage(data) if not x.get("problem")]
    gaps = lambda data: [x for x in warc.salvage(data) if x.get("problem")]
    last = gzip.compress(warc.record_bytes(99, "http://b", b"", "", None))

    # Deliberately corrupted: one record has a changed payload.
    changed = [*records[:20], records[20].replace(payloads[20][:9], b"\0" * 9), *records[21:]]
    data = gzip.compress(b"".join(changed)) + last
    assert ids(data) == [*range(20), *range(21, 60), 99] and len(gaps(data)) == 1

    # Deliberately corrupted: the member is cut off, or packed bytes in its middle are lost.
    for level in (0, 6):
        whole = gzip.compress(b"".join(records), level)
        half = len(whole) // 2
        assert ids(whole[:half])[:28] == list(range(28)) and len(gaps(whole[:half])) == 1
        found = ids(whole[:half] + whole[half + 50 :] + last)
        assert found[:28] == list(range(28)) and found[-1] == 99 and len(found) == len(set(found))
