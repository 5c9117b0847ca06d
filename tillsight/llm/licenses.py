"""Find licence notices: stretches of words whose bigrams match those of a licence template.

Only words count, so line breaks and comment marks do not matter.  Wherever a
text has an anchor word of a template, a window of the template's length is laid
around it.  Its similarity is the Dice coefficient of the two sets of word
bigrams.  Of overlapping matches the one that shares most bigrams counts.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrays import indexes, let, spans

# Licences by SPDX identifier, with the names under which notices cite them.
NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"],
}
# Sentences that put a work under a licence.
SENTENCES = ["Licensed under {}.", "Released under {}.", "This work is licensed under {}.",
             "This project is licensed under the terms of {}."]
GNU_HEADER = ("is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
              "Free Software Foundation, either version {} of the License, or (at your option) any later version.")
GNU_ONLY = "under the terms of the GNU {} version {} as published by the Free Software Foundation"
CREATIVE_COMMONS = ("By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions "
                    "of this Creative Commons {} 4.0 International Public License (\"Public License\").")
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
# Standard headers, and paragraphs of licence texts that no other licence has.
PARAGRAPHS = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND "
        "DISTRIBUTION"],
    "GPL-2.0": [GNU_HEADER.format("General Public License", "2"), GNU_ONLY.format("General Public License", "2"),
                "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0": [GNU_HEADER.format("General Public License", "3"), GNU_ONLY.format("General Public License", "3"),
                "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "LGPL-2.1": [GNU_HEADER.format("Lesser General Public License", "2.1"),
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-3.0": [GNU_HEADER.format("Lesser General Public License", "3"),
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "AGPL-3.0": [GNU_HEADER.format("Affero General Public License", "3"),
                 "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Mozilla Public License Version 2.0 1. Definitions"],
    "BSD-2-Clause": [BSD_CONDITIONS],
    "BSD-3-Clause": [
        BSD_CONDITIONS + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as "
        "a compiled binary, for any purpose, commercial or non-commercial, and by any means."],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Creative Commons Legal Code CC0 1.0 Universal"],
    "CC-BY-4.0": [CREATIVE_COMMONS.format("Attribution")],
    "CC-BY-SA-4.0": [CREATIVE_COMMONS.format("Attribution-ShareAlike")],
    "CC-BY-NC-4.0": [CREATIVE_COMMONS.format("Attribution-NonCommercial")],
}
# Templates of this many words are also compared with shorter and longer windows, as words may be missing or added.
LONG_WORDS = 20
WINDOW_SHARES = (0.8, 1, 1.25)
WORD = r"[\p{L}\p{N}]+"
# Place numbers pack a window's number and the anchor's position in the template.
MOST_WORDS = 10_000
# More words than a text can have.
TEXT_WORDS = 2**32
MIN_DICE = 0.8


def templates() -> list[tuple[str, str]]:
    """Pairs of licence identifier and template text."""
    notices = [(spdx, s.format(name)) for spdx, names in NAMES.items() for name in names for s in SENTENCES]
    return notices + [(spdx, text) for spdx, texts in PARAGRAPHS.items() for text in texts]


def bigrams(w: Column) -> Column:
    """The word bigrams of an array of words, in order."""
    return F.transform(indexes(F.size(w) - 1), lambda i: F.concat_ws(" ", F.get(w, i), F.get(w, i + 1)))


def tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def window_sizes(words: int) -> list[int]:
    """Lengths of the windows that a template of so many words is compared with."""
    return [round(words * share) for share in WINDOW_SHARES] if words >= LONG_WORDS else [words]


def anchor_words(templates: list[list[str]], min_dice: float) -> list[str]:
    """A few words of which every passage that matches one of the tokenised ``templates`` has at least one.

    A passage without a template's anchors lacks every bigram with one of them.
    They are chosen until this share of missing bigrams puts the coefficient
    below ``min_dice``: long words that many templates share come first.
    """
    shared = Counter(w for t in templates for w in set(t))
    chosen: set[str] = set()
    for template in templates:
        pairs = set(zip(template, template[1:]))
        for word in sorted(set(template), key=lambda w: (len(w) <= 5, -shared[w], w)):
            if sum(1 for p in pairs if {*p} & chosen) > len(pairs) * (2 - 2 * min_dice) / (2 - min_dice):
                break
            chosen.add(word)
    return sorted(chosen)


def license_notices(docs: DataFrame, known: list[tuple[str, str]] | None = None, min_dice: float = MIN_DICE) -> DataFrame:
    """``doc_id``, ``licenses`` (sorted identifiers) and ``notices`` for every row of ``docs`` (``doc_id``, ``text``).

    ``notices`` lists each matching passage once with its best template:
    ``license``, ``dice``, ``passage``.  Null and empty texts, and texts without
    a notice, have empty lists.
    """
    table = docs.sparkSession.createDataFrame(known or templates(), "license string, template string")
    rows = [r for r in table.select("license", tokens(F.col("template")).alias("words")).collect() if len(r["words"]) > 1]
    anchors = anchor_words([r["words"] for r in rows], min_dice)
    windows, places = [], {a: [] for a in anchors}
    for row in rows:
        own = list(dict.fromkeys(map(" ".join, zip(row["words"], row["words"][1:]))))
        for size in window_sizes(len(row["words"])):
            for at, word in enumerate(row["words"]):
                if word in places:
                    places[word].append(str(len(windows) * MOST_WORDS + at))
            windows.append(F.struct(F.lit(row["license"]).alias("license"), F.split(F.lit(",".join(own)), ",").alias("pairs"),
                                    F.lit(len(own)).alias("n"), F.lit(size).alias("size")))
    told = F.array(*windows)
    placed = F.map_from_arrays(F.split(F.lit(",".join(anchors)), ","),
                               F.array(*[F.split(F.lit(",".join(places[a])), ",").cast("array<int>") for a in anchors]))

    def scored(pairs: Column, window: Column) -> Column:
        first = (window % TEXT_WORDS).cast("int")

        def compared(t: Column) -> Column:
            own = F.array_distinct(F.slice(pairs, first + 1, t["size"] - 1))
            return let(own, lambda o: let(F.size(F.array_intersect(o, t["pairs"])), lambda shared: F.struct(
                (-shared).alias("minus_shared"), (-2.0 * shared / (F.size(o) + t["n"])).alias("minus_dice"), t["license"].alias("license"),
                first.alias("first"), F.least(first + t["size"] - 1, F.size(pairs)).alias("last"))))

        return let(F.get(told, F.floor(window / TEXT_WORDS).cast("int")), compared)

    def matches(words: Column) -> Column:
        """The best matches that do not overlap, best first."""
        def around(i: Column) -> Column:
            """Window number and first word, in one number each: Spark tells these apart by hash, but structs pair by pair."""
            return F.transform(placed[F.get(words, i)], lambda code: F.floor(code / MOST_WORDS) * TEXT_WORDS + F.greatest(
                F.lit(0), i - code % MOST_WORDS))

        anchored_at = F.filter(indexes(F.size(words)), lambda i: F.get(words, i).isin(anchors))
        places_found = F.array_distinct(F.flatten(F.transform(anchored_at, around)))
        close = let(bigrams(words), lambda pairs: F.filter(
            F.transform(places_found, lambda w: scored(pairs, w)), lambda m: -m["minus_dice"] >= min_dice))
        return let(F.array_sort(close), lambda found: F.aggregate(found, F.slice(found, 1, 0), lambda kept, m: F.when(
            F.exists(kept, lambda k: (k["first"] <= m["last"]) & (m["first"] <= k["last"])), kept).otherwise(F.concat(kept, F.array(m)))))

    def notices(text: Column) -> Column:
        def described(found: Column) -> Column:
            def one(m: Column) -> Column:
                start, end = F.get(found, m["first"])["start"], F.get(found, m["last"])["end"]
                return F.struct(m["license"].alias("license"), (-m["minus_dice"]).alias("dice"),
                                F.substring(text, (start + 1).cast("int"), (end - start).cast("int")).alias("passage"))

            return F.array_distinct(F.transform(let(F.transform(found, lambda w: F.lower(w["found"])), matches), one))

        return let(spans(text, WORD), described)

    anchored = let(F.lower("text"), lambda p: reduce(or_, [p.contains(a) for a in anchors]))
    matched = notices(F.when(anchored, F.col("text")).otherwise(""))
    return docs.select("doc_id", matched.alias("notices")).select(
        "doc_id", F.array_sort(F.array_distinct(F.col("notices.license"))).alias("licenses"), "notices")
