"""Archives, licence notices and the whole corpus pipeline."""

import hashlib
import os

import corpus_pipeline
from eventide.llm import licenses, warc


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é\r\n\r\n漢" * 9000
    pages = [(1, "http://a", long), (2, None, long), (3, "x\r\ny", None), (4, "", ""), (5, "http://b", "small"), (6, "http://b", "small"), (7, None, "q" * 1000), (9, None, "q" * 1000),
             (9, None, "q" * 1000), (8, None, "0\r\n\r\nWARC/1.1\r\n")]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([(*p, 0) for p in pages], "page_id bigint, url string, html string, digest int").repartition(3), folder)
    rows = warc.read_archives(spark, folder).collect()
    got = sorted((int(r.record_id.split(":")[2]), r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload)) for r in rows)
    revisits = {1: "urn:page:2", 7: "urn:page:9"}
    body = {i: (h or "").encode() for i, _, h in pages}
    assert got == sorted((i, "revisit" if i in revisits else "response", revisits.get(i), len(body[i]), hashlib.sha1(body[i]).hexdigest(), None if i in revisits else body[i]) for i, _, _ in pages)


def test_long_records_are_written_in_segments():
    records = warc.page_records("urn:page:1", "u", "é" * 40_000, hashlib.sha1(("é" * 40_000).encode()).hexdigest(), None)
    assert len(records) == 3 and "WARC-Segment-Total-Length" in records[-1]
    assert all(len(r) < warc.SEGMENT + 1000 for r in records)


MIT = licenses.TEMPLATES["MIT"][2]


def test_notices_and_their_differences():
    text = "Licensed fishermen sang.\nReleased under the MIT License.\nAll copyright jokes aside: this is licensed under the GNU General Public License, version 3.\n\n" + MIT.replace("free of charge", "free of any charge").replace(" ", "\n", 9)
    found = licenses.notices(text)
    assert [(n["license"], n["missing"], n["added"]) for n in found] == [("MIT", [], []), ("GPL-3.0", [], []), ("MIT", [], ["any"])]
    assert text[found[0]["start"] : found[0]["end"]] == "Released under the MIT License"
    assert text[found[2]["start"] : found[2]["end"]].startswith("Permission\nis") and found[2]["end"] == len(text) - 1
    for name, wordings in licenses.TEMPLATES.items():
        for wording in wordings:
            assert [(n["license"], n["missing"], n["added"]) for n in licenses.notices(f"word {wording} word")] == [(name, [], [])]


def test_customary_short_forms():
    for text, name in [
        ("Licensed under the terms of the MIT license.", "MIT"), ("It is licensed under MIT.", "MIT"), ("SPDX-License-Identifier: MIT", "MIT"),
        ("# SPDX-License-Identifier: Apache-2.0", "Apache-2.0"), ("SPDX-License-Identifier: GPL-2.0-or-later\n", "GPL-2.0"),
        ("Licensed under the Apache License 2.0", "Apache-2.0"), ("Licensed under the GNU General Public License v3.0", "GPL-3.0"),
        ("Licensed under the GNU Lesser General Public License v2.1", "LGPL-2.1"), ("licensed under the terms of the BSD 3-Clause license", "BSD-3-Clause"),
    ]:
        assert [n["license"] for n in licenses.notices(text)] == [name], text
    for text in ["Licensed under the Fish License", "licensed under the BSD License", "Licensed under the Apache License 1.1", "SPDX-License-Identifier: MIT-0",
                 "Licensed under the GNU General Public License v4.0", "The license of the driver is under review."]:
        assert licenses.notices(text) == [], text


def test_white_space_inside_a_notice_does_not_matter():
    for name in ("BSD-2-Clause", "BSD-3-Clause", "MIT", "Apache-2.0"):
        indented = licenses.TEMPLATES[name][-1].replace(" ", "\n" + " " * 40)
        assert [(n["license"], n["missing"], n["added"]) for n in licenses.notices("word " * 50 + indented + " word" * 50)] == [(name, [], [])]


def test_headers_of_related_licences_are_told_apart():
    header = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by "
              "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    kinds = {"AGPL-3.0": ("Affero ", "3"), "GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3")}
    for name, (kind, version) in kinds.items():
        for work in ("program", "library", "file"):
            assert [n["license"] for n in licenses.notices(header.format(work, kind, version))] == [name]
    assert licenses.notices(header.format("library", "Library ", "2")) == []


def test_scan_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "license " * 3000, 0), (4, MIT, 0), (4, MIT, 0)], "doc_id bigint, text string, license int")
    assert [(r.doc_id, r.license, r.start, r.exact) for r in licenses.scan(docs).collect()] == [(4, "MIT", 0, True)] * 2


def test_pipeline_keeps_clean_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, before = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, tables)
        assert after.columns == columns
        assert after.count() > 0.7 * before.count(), name
        before = after
    packed = corpus_pipeline.run(spark, tables)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in before.select("doc_id").collect()}
