"""Licence texts and notices in small made-up documents."""

import textwrap

from quartercast.llm.licenses import known_licenses, scan_licenses


def test_whole_texts_and_notices(spark):
    texts = {r.license_id: r.text for r in known_licenses(spark).collect() if "\n" in r.text}
    mit = texts["MIT"]
    docs = [
        (1, mit, "MIT", []), (2, mit.upper().replace("\n\n", "\n").replace("LICENSE", "LICENCE"), "MIT", []),
        (3, mit.replace("<year> <copyright holders>", "2031 Ada Example, all rights reserved"), "MIT", []),
        (4, mit + "\nOne more condition.", None, []), (5, None, None, []), (6, "", None, []),
        (7, "Copyright 2031 Ada Example", None, []), (8, mit, "MIT", []),
        (9, "Some prose.\nReleased under the MIT Licence.\n* licensed under CC BY-NC 4.0", None, ["CC-BY-NC-4.0", "MIT"]),
        (10, "We say: Released under the MIT License. And more.", None, []),
        (11, "Released under the MIT License.", "MIT", ["MIT"]), (12, texts["BSD-3-Clause"], "BSD-3-Clause", []),
        (13, texts["BSD-2-Clause"], "BSD-2-Clause", []),
    ]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t, *_ in docs], "doc_id long, text string, digest string, place int")
    got = {r.doc_id: (r.license_id, r.notices) for r in scan_licenses(df).collect()}
    assert got == {i: (license_id, notices) for i, _, license_id, notices in docs}
    assert scan_licenses(df.limit(0)).count() == 0


def test_common_forms_of_known_licences(spark):
    texts = {r.license_id: r.text for r in known_licenses(spark).collect() if "\n" in r.text}
    body = texts["MIT"].split("\n", 1)[1]
    wrapped = "\n".join(textwrap.fill(part, 76) for part in texts["ISC"].split("\n"))
    assert "\ncopyright notice and this" in wrapped
    docs = {1: ("The MIT License (MIT)\n" + body, "MIT"), 2: (body, "MIT"), 3: (wrapped, "ISC"),
            4: (body.replace("(c) <year> <copyright holders>", "Ada Example"), "MIT")}
    full = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"]
    docs |= {10 + i: (" ".join(texts[name].split(" ")).replace("\n\n", "\n"), name) for i, name in enumerate(full)}
    df = spark.createDataFrame([(i, t) for i, (t, _) in docs.items()], "doc_id long, text string")
    assert {r.doc_id: r.license_id for r in scan_licenses(df).collect()} == {i: name for i, (_, name) in docs.items()}


def test_any_line_can_be_a_notice_of_the_callers_own(spark):
    known = spark.createDataFrame([("Own", "Free for all uses")], "license_id string, text string")
    df = spark.createDataFrame([(1, "Prose.\nFREE for all uses!"), (2, "Prose.")], "doc_id long, text string")
    assert {r.doc_id: r.notices for r in scan_licenses(df, known).collect()} == {1: ["Own"], 2: []}
