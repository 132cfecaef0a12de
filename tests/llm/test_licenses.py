"""Licence lookups through case, punctuation, copyright lines and spellings."""

from __future__ import annotations

from importlib.resources import files

from graphloom.llm.licenses import ISC, MIT, find_licenses


def test_licenses(spark):
    texts = ["MIT Licence\n\nCopyright (c) 2020 A. Person\n\n" + MIT.upper().replace("SUBLICENSE", "SUBLICENCE"),
             ISC.replace("\n", " "), "Some text.\nreleased under the MIT licence!\nMore.\nReleased under the MIT License.",
             "Licensed under CC BY-NC 4.0.", "The MIT License is short.", None, "", MIT[:-20]]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "licensed under cc by-nc 4.0", "", "")]
    got = find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string, license string, scope string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (0, "MIT", "text"), (1, "ISC", "text"), (2, "MIT", "line"), (3, "CC-BY-NC-4.0", "text"),
        (None, "CC-BY-NC-4.0", "text")], key=str)
    assert find_licenses(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_full_texts_and_notices(spark):
    folder = files("graphloom.llm").joinpath("known_licenses")
    full = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"]
    rows = [(name, folder.joinpath(name + ".txt").read_text("utf-8").upper()) for name in full]
    rows += [("MIT", "SPDX-License-Identifier: MIT"), ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
             ("GPL-3.0", "// SPDX-License-Identifier: GPL-3.0-or-later")]
    got = find_licenses(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id bigint, text string"))
    assert {(r.doc_id, r.license) for r in got.where("scope = 'text'").collect()} == {(i, name) for i, (name, _) in enumerate(rows)}
