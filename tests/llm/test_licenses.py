"""Licence notices against a comparison of every window with every template."""

import re

from tillsight.llm import licenses


def words_of(text):
    return re.findall(r"[^\W_]+", text.lower())


def plain_matches(text):
    words, found = words_of(text), []
    for spdx, template in licenses.templates():
        known = words_of(template)
        theirs = set(zip(known, known[1:]))
        for size in licenses.window_sizes(len(known)):
            for first in range(len(words) - 1):
                window = words[first:first + size]
                own = set(zip(window, window[1:]))
                shared = len(own & theirs)
                if 2 * shared >= licenses.MIN_DICE * (len(own) + len(theirs)):
                    found.append((-shared, -2 * shared / (len(own) + len(theirs)), spdx, first, first + len(window)))
    kept = []
    for match in sorted(found):
        if all(match[4] <= k[3] or k[4] <= match[3] for k in kept):
            kept.append(match)
    return sorted({k[2] for k in kept})


def test_notices_equal_the_full_comparison(spark):
    mit = licenses.PARAGRAPHS["MIT"][0]
    texts = ["", "No notice here.", "Some text.\nReleased under the MIT License.", "licensed UNDER the apache license version 2.0!",
             "Intro\n\n" + mit[:200] + "\n" + mit[200:] + "\n\nCode", "This work is licensed under CC BY 4.0.\nReleased under the MIT License.",
             "It was released under pressure.", "Licensed under the MIT License. " + "And much more text follows here. " * 9,
             "x " * 5_000 + "\nLicensed under CC0 1.0."]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, None, "x")], "doc_id long, text string, licenses string")
    got = {r["doc_id"]: r["licenses"] for r in licenses.license_notices(docs).collect()}
    assert got.pop(None) == []
    assert got == {i: plain_matches(t) for i, t in enumerate(texts)}
    assert got[4] == ["MIT"] and got[5] == ["CC-BY-4.0", "MIT"]
    assert got[7] == ["MIT"]
    assert licenses.license_notices(docs.where("false")).count() == 0


def test_notices_among_other_words_and_in_comments(spark):
    apache = ["Copyright 2020 Foo", "", "Licensed under the Apache License, Version 2.0 (the \"License\");",
              "you may not use this file except in compliance with the License.", "You may obtain a copy of the License at", "",
              "    http://www.apache.org/licenses/LICENSE-2.0"]
    mit = licenses.PARAGRAPHS["MIT"][0]
    texts = {"Copyright 2020 Foo. Released under the MIT License.": ["MIT"],
             "\n".join(f"# {line}" for line in apache) + "\nimport os\n" * 20: ["Apache-2.0"],
             "/*\n" + "\n".join(f" * {mit[i:i + 60]}" for i in range(0, 60, 60)) + mit[60:].replace(", ", ",\n * ") + "\n */": ["MIT"]}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in licenses.license_notices(docs).collect()}
    assert [rows[i]["licenses"] for i in range(3)] == list(texts.values())
    assert [tuple(n) for n in rows[0]["notices"]] == [("MIT", 1.0, "Released under the MIT License")]


def test_a_real_notice_of_each_licence(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\n"
           "the Free Software Foundation; either version {} of the License, or\n(at your option) any later version.\n")
    bsd = licenses.BSD_CONDITIONS.replace("1. ", "\n\n* ").replace("2. ", "\n\n* ")
    disclaimer = "\n\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES"
    texts = {
        "GPL-2.0": gnu.format("General Public License", 2), "GPL-3.0": gnu.format("General Public License", 3),
        "LGPL-2.1": gnu.format("Lesser General Public License", "2.1"), "LGPL-3.0": gnu.format("Lesser General Public License", 3),
        "AGPL-3.0": gnu.format("Affero General Public License", 3),
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not "
                   "distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */",
        "BSD-2-Clause": bsd + disclaimer,
        "BSD-3-Clause": bsd + "\n\n* Neither the name of Foo Inc. nor the names of its contributors may be used to endorse or promote products "
                        "derived from this software without specific prior written permission." + disclaimer,
        "ISC": "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided "
               "that the above\ncopyright notice and this permission notice appear in all copies.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "MIT": licenses.PARAGRAPHS["MIT"][0], "Apache-2.0": licenses.PARAGRAPHS["Apache-2.0"][0],
        "CC0-1.0": "To the extent possible under law, Foo has waived all copyright and related or neighboring rights to this work.",
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."}
    assert set(texts) == set(licenses.NAMES)
    docs = spark.createDataFrame([(i, f"Some words before. {t} And some after.") for i, t in enumerate(texts.values())], "doc_id long, text string")
    got = {r["doc_id"]: r["licenses"] for r in licenses.license_notices(docs).collect()}
    assert {spdx: got[i] for i, spdx in enumerate(texts)} == {spdx: [spdx] for spdx in texts}


def test_a_text_with_very_many_notices(spark):
    """As in files that list the licences of hundreds of dependencies (made-up names)."""
    text = "\n".join(f"package{n} by author{n}. Released under the {('MIT', 'ISC')[n % 2]} License." for n in range(1000))
    (found,) = licenses.license_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert found["licenses"] == ["ISC", "MIT"] and {n["dice"] for n in found["notices"]} == {1.0}
