"""Finds licence notices and full licence texts in documents by comparing them with templates.

Texts are normalised (case, punctuation, spelling of "licence"), cut into word
bigrams and compared by Dice's coefficient. A segment can only reach the wanted
coefficient with a template of similar size, so sizes rule out most templates
before any bigram is compared, and an index from bigrams to templates finds the
rest. Segments are lines, paragraphs, and word windows of each template's size
that slide over the whole text. A window has to hold some of the template's
longest bigrams, so most of a text needs no comparison.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.common import pieces, plain_words, texts
from lapsekit.sources.tables import read_table

MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version."""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:"""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
ISC_TERMS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
AGPL_SECTION = """13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other
provision of this License, if you modify the Program, your modified version must prominently offer all users interacting
with it remotely through a computer network (if your version supports such interaction) an opportunity to receive the
Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge,
through some standard or customary means of facilitating copying of software. This Corresponding Source shall include the
Corresponding Source for any work covered by version 3 of the GNU General Public License that is incorporated pursuant to
the following paragraph. Notwithstanding any other provision of this License, you have permission to link or combine any
covered work with a work licensed under version 3 of the GNU General Public License into a single combined work, and to
convey the resulting work. The terms of this License will continue to apply to the part which is the covered work, but
the work with which it is combined will remain governed by version 3 of the GNU General Public License.

"""
GNU_LICENSES = (
    ("GPL-1.0", "General", "1"),
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)


def _full_texts() -> tuple[tuple[str, str], ...]:
    """Whole licences by their identifier."""
    found = {p.stem: p.read_text("utf-8") for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    # The terms of the AGPL are those of the GPL but for its name and one section.
    terms = found["GPL-3.0"][found["GPL-3.0"].index("TERMS AND CONDITIONS") :]
    before, after = terms[: terms.index("  13. Use with")], terms[terms.index("  14. Revised Versions") :]
    after = after.replace("GNU General", "GNU Affero General")
    found["AGPL-3.0"] = "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 " + before + AGPL_SECTION + after
    return (*found.items(), ("MIT", f"{MIT_TEXT} {MIT_TERMS}"), ("ISC", f"{ISC_TEXT} {ISC_TERMS}"))


#: Licence identifiers with the notices that stand for them.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", MIT_TEXT),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", APACHE_HEADER),
    *((key, f"This work is licensed under the GNU {name} Public License, version {v}.") for key, name, v in GNU_LICENSES),
    *((key, GPL_HEADER.replace("General", name).replace("version 3", f"version {v}")) for key, name, v in GNU_LICENSES),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0 Universal."),
    ("BSD", BSD_TEXT),
    ("ISC", ISC_TEXT),
    ("MPL-2.0", MPL_HEADER),
    *_full_texts(),
)

MATCH_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("license", pa.string()), ("dice", pa.float64()), ("start_line", pa.int64()), ("end_line", pa.int64())]
)


def normalised(text: bytes) -> list[bytes]:
    """Words of a notice without case, punctuation and spelling variants."""
    return [b"licen" + w[5:].replace(b"c", b"s") if w.startswith((b"licenc", b"licens")) else w for w in plain_words(text)]


def bigrams(words: list[bytes]) -> Counter:
    """Word pairs with their counts."""
    return Counter(zip(words, words[1:]))


def dice(a: Counter, b: Counter) -> float:
    """Twice the shared pairs over all pairs of both; 0 if neither has any."""
    total = a.total() + b.total()
    return 2 * (a & b).total() / total if total else 0.0


class TemplateIndex:
    """Templates by size and by the bigrams that they hold."""

    def __init__(self, templates: tuple[tuple[str, str], ...], least: float):
        self.least = least
        self.templates = [(name, bigrams(normalised(text.encode()))) for name, text in templates]
        self.holders = defaultdict(set)
        for k, (_, pairs) in enumerate(self.templates):
            for pair in pairs:
                self.holders[pair].add(k)
        # Dice >= t needs the smaller size to be at least t / (2 - t) of the larger.
        self.ratio = least / (2 - least)
        sizes = [pairs.total() for _, pairs in self.templates]
        self.smallest, self.largest = min(sizes) * self.ratio, max(sizes) / self.ratio
        # A similar window lacks few of a template's bigrams, so it has at least ``needed`` of some chosen ones.
        self.chosen, self.needed = defaultdict(list), []
        for k, (_, pairs) in enumerate(self.templates):
            missing, held = int(sizes[k] * (1 - self.ratio)), 0
            for pair in sorted(pairs, key=lambda x: (-len(x[0] + x[1]), x)):
                if held > 2 * missing:
                    break
                self.chosen[pair].append(k)
                held += pairs[pair]
            self.needed.append(held - missing)

    def windows(self, words: list[bytes]) -> Iterator[tuple[str, float, int, int, int]]:
        """(licence, coefficient, template size, first word, end) of each similar window of a template's size."""
        pairs = list(zip(words, words[1:]))
        hits = defaultdict(list)
        for i in [i for i, pair in enumerate(pairs) if pair in self.chosen]:
            for k in self.chosen[pairs[i]]:
                hits[k].append(i)
        for k, at in hits.items():
            name, template = self.templates[k]
            size, needed = template.total(), self.needed[k]
            length, following = min(size, len(pairs)), 0
            for first, last in zip(at, at[needed - 1 :]):
                for start in range(max(following, last - length + 1), min(first, len(pairs) - length) + 1):
                    if start != following or not start:
                        held = Counter(pairs[start : start + length])
                        shared = (held & template).total()
                    else:
                        old, new = pairs[start - 1], pairs[start + length - 1]
                        shared -= held[old] <= template.get(old, 0)
                        held[old] -= 1
                        shared += held[new] < template.get(new, 0)
                        held[new] += 1
                    following = start + 1
                    value = 2 * shared / (size + length)
                    if value >= self.least:
                        yield name, value, size, start, start + length + 1

    def best(self, words: list[bytes]) -> tuple[str, float, int] | None:
        """Licence, coefficient and size of the most similar template that reaches the wanted coefficient."""
        n = len(words) - 1
        if not self.smallest <= n <= self.largest:
            return None
        near = set()
        for pair in zip(words, words[1:]):
            if pair in self.holders:
                near |= self.holders[pair]
        near = [k for k in near if self.ratio * n <= self.templates[k][1].total() <= n / self.ratio]
        if not near:
            return None
        own = bigrams(words)
        value, k = max((dice(own, self.templates[k][1]), -k) for k in near)
        return (self.templates[-k][0], value, self.templates[-k][1].total()) if value >= self.least else None


def scan(text: bytes, index: TemplateIndex) -> Iterator[tuple[str, float, int, int]]:
    """(licence, coefficient, first line, last line) of each notice; lines count from 1.

    Segments are the single lines, the runs of lines between blank ones, and
    windows over the whole text. Of segments that overlap, the one that shares
    most with its template counts.
    """
    words: list[bytes] = []
    line_of: list[int] = []
    found = []
    start = lines = 0
    for number, line in enumerate([*text.split(b"\n"), b""], 1):
        own = normalised(line)
        if own:
            if best := index.best(own):
                found.append((*best, len(words), len(words) + len(own)))
            words += own
            line_of += [number] * len(own)
            lines += 1
            continue
        if lines > 1 and len(words) - start <= index.largest + 1 and (best := index.best(words[start:])):
            found.append((*best, start, len(words)))
        start, lines = len(words), 0
    found += index.windows(words)
    # Shared bigrams less those that only one side has.
    found.sort(key=lambda x: (-(x[2] + x[4] - x[3] - 1) * (x[1] - 0.5), x[3]))
    taken, notices = bytearray(len(words)), []
    for name, value, _, a, b in found:
        if taken.find(1, a, b) < 0:
            taken[a:b] = b"\1" * (b - a)
            notices.append((name, value, line_of[a], line_of[b - 1]))
    yield from sorted(notices, key=lambda x: x[2:])


def find_licenses(
    documents: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.8
) -> DataFrame:
    """Rows (doc_id, license, dice, start_line, end_line), one per notice found in ``text``.

    Documents with null or empty text, or without a notice, give no row;
    repeated rows give repeated notices. Whole texts are read line by line.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates, least)
        for batch in pieces(batches, "text"):
            rows = [
                dict(zip(MATCH_SCHEMA.names, (doc_id, *found)))
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch, "text"))
                for found in scan(text, index)
            ]
            yield pa.RecordBatch.from_pylist(rows, MATCH_SCHEMA)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, license string, dice double, start_line long, end_line long"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licenses(read_table(spark, folder, "documents"))
