"""Toxicity, quality, licenses and web archives."""

import hashlib
import io
import random
import struct
import zipfile

import numpy as np
import pyarrow as pa

from librarium.llm.licenses import LICENSES, scan_licenses, scan_text
from librarium.llm.quality import grade_texts, train_quality
from librarium.llm.tables import labelled_sample
from librarium.llm.toxicity import LexiconAutomaton, score_toxicity, train_toxicity
from librarium.llm.web_archives import find_members, read_packages, write_packages

#: Invented stand-ins for abusive words.
BAD = ["grumblewit", "snorkelfiend"]


def invented(n, seed):
    """Made-up texts; every fourth one is toxic, every third one of low quality."""
    chance, rows = random.Random(seed), []
    for i in range(n):
        words = [f"{chance.choice('bcdfgh')}a{chance.choice('lmnrst')}{chance.choice('eiou')}" for _ in range(40)]
        if i % 4 == 0:
            words[5:5] = [BAD[i // 4 % 2]]
        if i % 3 == 0:
            words = [w + "%%" for w in words]
        rows.append((i, " ".join(words), int(i % 4 == 0), 0 if i % 3 == 0 else 2 - int(i % 4 == 0)))
    return rows


def test_automaton_equals_edit_distance():
    def distance(a, b):
        """Edits from a to b, a swap of neighbours being one."""
        d = {(i, j): i + j for i in range(len(a) + 1) for j in range(len(b) + 1) if not i or not j}
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
                if i > 1 and j > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
                    d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
        return d[len(a), len(b)]

    chance, forms = random.Random(3), ["abcab", "bacca", "aabbc"]
    words = ["".join(chance.choices("abcd", k=chance.randint(1, 7))) for _ in range(3000)]
    ends = np.cumsum([len(w) for w in words])
    chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    got = LexiconAutomaton(["ddd"], forms, ["dc"], ["abca", "dbcab"]).match(chars, ends - [len(w) for w in words], ends)
    for word, kind in zip(words, got):
        near = word not in ("abca", "dbcab") and any(distance(word, f) <= 1 for f in forms)
        assert kind == (2 if word.startswith("ddd") or word == "dc" else int(near)), word


def test_toxicity_on_unseen_texts(spark, docs, no_docs):
    schema = "doc_id long, text string, toxic int, grade int"
    model = train_toxicity(spark.createDataFrame(invented(200, 1), schema))
    unseen = score_toxicity(spark.createDataFrame(invented(100, 2), schema), model).collect()
    assert np.mean([r.predicted == r.toxic for r in unseen]) > 0.95
    for text, toxic in [
        ("you gumblewit", 1), ("you rumblewit", 1), ("you grmblewit", 1), ("you rgumblewit", 1), ("a xnorkelfiend", 1),
        ("a snrokelfiend", 1), ("you gumbelwit", 0), ("you humble wit", 0), ('they said "gumblewit"', 0),
    ]:
        found = score_toxicity(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
        assert found.predicted == toxic, (text, found.score)
    odd = score_toxicity(docs, model)
    assert odd.count() == docs.count() and odd.where("score is null or score not between 0 and 1").count() == 0
    assert odd.columns.count("score") == 1
    assert score_toxicity(no_docs, model).count() == 0
    unlabelled = train_toxicity(spark.createDataFrame([], schema))
    assert score_toxicity(docs, unlabelled).select("score").distinct().count() == 1


def test_quality_on_unseen_texts(spark, docs):
    schema = "doc_id long, text string, toxic int, grade int"
    model = train_quality(spark.createDataFrame(invented(300, 1), schema), 3)
    assert model.thresholds[0] < model.thresholds[1]
    unseen = grade_texts(spark.createDataFrame(invented(100, 2), schema), model).collect()
    assert np.mean([r.keep == (r.grade > 0) for r in unseen]) > 0.95
    means = [np.mean([r.expected_grade for r in unseen if r.grade == g]) for g in range(3)]
    assert means[0] < means[1] < means[2]
    assert grade_texts(docs, model).where("tail_probability between 0 and 1").count() == docs.count()


#: Statements as projects make them, at least one for each license.
STATEMENTS = """
gpl-2.0 | distributed under the GNU General Public License v2
gpl-2.0 | SPDX-License-Identifier: GPL-2.0-only
gpl-3.0 | GNU General Public License v3
gpl-3.0 | GNU General Public License, version 3 or later
gpl-3.0 | released under GNU GPLv3, see https://www.gnu.org/licenses/gpl-3.0.html
lgpl | under the terms of the GNU Lesser General Public License
agpl | GNU Affero General Public License
gfdl | the GNU Free Documentation License
apache-2.0 | Licensed under the Apache License, Version 2.0 (the "License")
mit | SPDX-License-Identifier: MIT
mit | https://opensource.org/licenses/MIT
bsd | BSD License
bsd | licensed under a BSD-style license
bsd-2-clause | Simplified BSD License
bsd-3-clause | BSD 3-Clause License
bsd-4-clause | BSD-4-Clause license
0bsd | Zero-Clause BSD License
isc | ISC License
mpl-1.1 | Mozilla Public License Version 1.1
mpl-2.0 | Mozilla Public License v2.0
epl-1.0 | Eclipse Public License v1.0
epl-2.0 | Eclipse Public License - v 2.0
cddl | Common Development and Distribution License
cpl | Common Public License
eupl | European Union Public Licence
artistic-2.0 | Artistic License 2.0
boost | Boost Software License
zlib | the zlib license
unlicense | This is free and unencumbered software: https://unlicense.org
wtfpl | WTFPL
postgresql | PostgreSQL Licence
python | Python Software Foundation License
ofl | SIL Open Font License
odbl | Open Database License
odc-by | Open Data Commons Attribution License
cc0 | Creative Commons Zero
cc-by | Creative Commons Attribution 4.0 International
cc-by | https://creativecommons.org/licenses/by/4.0/
cc-by-sa | Creative Commons Attribution-ShareAlike 4.0
cc-by-nc | https://creativecommons.org/licenses/by-nc/4.0/
cc-by-nd | http://creativecommons.org/licenses/by-nd/3.0
cc-by-nd | Creative Commons Attribution-NoDerivatives
cc-by-nc-sa | https://creativecommons.org/licenses/by-nc-sa/4.0/
public-domain | released into the public domain
proprietary | All rights reserved.
"""


def test_every_license_is_found_in_a_statement():
    known = {line.split(" | ")[0] for line in LICENSES.strip().splitlines()}
    stated = [line.split(" | ") for line in STATEMENTS.strip().splitlines()]
    assert known == {label for label, _ in stated}
    for label, statement in stated:
        assert {rule.label for _, _, rule in scan_text(statement.lower().encode())[1]} == {label}, statement


def test_licenses(spark, docs):
    rows = [
        (1, "Under the Apache License, Version 2.0.\nMIT\n license; CC-BY", 11, 3, 2, 9, "apache,cc-by,mit", "apache,apache-2.0,cc-by,mit"),
        (2, "SPDX-License-Identifier: MPL-2.0", 6, 0, None, None, "", "mpl-2.0"),
        (3, "summit licenses", 2, 0, None, None, "", ""),
    ]
    got = scan_licenses(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")).orderBy("doc_id")
    names = ["doc_id", "text", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels"]
    assert [tuple(r) for r in got.select(names).collect()] == rows
    assert scan_licenses(docs).where("labels <> '' or score > 0").count() == 0


def test_a_find_inside_another_goes():
    _, finds = scan_text(b"licensed under the mozilla public license 2.0")
    assert [(f[2].label, f[2].sureness) for f in finds] == [("mpl-2.0", 0.95)]


def test_archives_round_trip(spark, scratch_dir):
    large = "<p>é" * 400
    rows = [(1, "http://a", large), (5, "http://b", large), (3, None, large), (2, "http://c", "tiny"), (4, "http://d", "tiny"), (6, "x\ny", None)]
    packages = write_packages(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/archive-test")
    packages = spark.createDataFrame(packages.collect(), packages.schema)
    got = {r.page_id: r for r in read_packages(packages).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        data, revisit = (html or "").encode(), page in (1, 3)
        r = got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 5) if revisit else ("response", None))
        assert r.html == (None if revisit else html or "")


def test_zip64_directories_are_read():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("one", b"first")
        with package.open("two", "w", force_zip64=True) as member:
            member.write(b"second")
    data = file.getvalue()
    # Move the directory's place into ZIP64 records, as for archives beyond 4 GB.
    end = data.rindex(b"PK\5\6")
    count, size, at = struct.unpack("<H2L", data[end + 10 : end + 20])
    large = b"PK\6\6" + struct.pack("<QHHLLQQQQ", 44, 45, 45, 0, 0, count, count, size, at)
    locator = b"PK\6\7" + struct.pack("<LQL", 0, end, 1)
    tail = b"PK\5\6" + struct.pack("<4H2LH", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    whole = data[:end] + large + locator + tail
    members = find_members(io.BytesIO(whole), len(whole))
    assert {n: whole[a : a + size] for n, (a, size) in members.items()} == {"one": b"first", "two": b"second"}


def test_arrow_slices_keep_their_texts():
    from librarium.llm.words import Words, is_blank_separated

    texts = pa.array(["skip me", "a bb", None, "", "c"]).slice(1)
    assert Words(texts, is_blank_separated()).counts().tolist() == [2, 0, 0, 1]


def test_a_labelled_sample_has_each_text_once(spark):
    docs = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (3, "c"), (4, None), (5, "d")], "doc_id long, text string"
    )
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (3, 1), (4, 1)], "doc_id long, toxic int")
    found = labelled_sample(docs, labels, 10).collect()
    assert sorted(map(tuple, found)) == [("a", 0), ("b", 1), ("c", 1)]
    assert labelled_sample(docs, labels, 2).count() == 2
