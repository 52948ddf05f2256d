"""Licence notices among ordinary words, over small files made up for the tests."""

import math
import re
from collections import Counter

from saaslens.llm import license_texts as texts
from saaslens.llm import licenses


def test_ordinary_words_around_a_notice_weigh_little(spark):
    ordinary = "please read our other file about how we work here when you find more than one place that may need it"
    header = f"{ordinary}, licensed under the GNU General Public License, version 3"
    rows = [(f"src/{i}.txt", ordinary) for i in range(3000)] + [("src/main.c", header)]
    found = licenses.licence_notices(spark.createDataFrame(rows, "path string, text string")).collect()
    assert [(r.path, r.licence) for r in found] == [("src/main.c", "GPL-3.0")]


def _cosine(said, wording, rarity):
    a, b = (Counter(w for w in re.split("[^a-z0-9]+", t.lower()) if w) for t in (said, wording))
    dot = sum(a[w] * b[w] * rarity(w) ** 2 for w in a)
    return dot / math.sqrt(sum((n * rarity(w)) ** 2 for w, n in a.items()) * sum((n * rarity(w)) ** 2 for w, n in b.items()))


def test_headers_titles_and_whole_licences(spark):
    gpl = [
        "This program is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by",
        "the Free Software Foundation, either version 3 of the License, or", "(at your option) any later version.", "",
        "This program is distributed in the hope that it will be useful,",
    ]
    bsd = texts.BSD_OPENING + texts.BSD_CONDITIONS
    expected = {
        "/*\n" + "\n".join(f" * {line}" for line in gpl) + "\n */\nint main;": "GPL-3.0",
        "     Apache License\n  Version 2.0, January 2004\n http://www.apache.org/licenses/\n\n1. Definitions": "Apache-2.0",
        "// SPDX-License-Identifier: MIT\nint x;": "MIT",
        "# SPDX-License-Identifier: Apache-2.0\nx = 1": "Apache-2.0",
        "// SPDX-License-Identifier: Zlib": None,
        "Released under the Invented License": None,
        texts.BSD_OPENING: "BSD-2-Clause",
        f"Copyright (c) 2020 Somebody{bsd}{texts.BSD_DISCLAIMER}": "BSD-2-Clause",
        f"Copyright (c) 2020 Somebody{bsd}{texts.BSD_ENDORSEMENT}{texts.BSD_DISCLAIMER}": "BSD-3-Clause",
        f"MIT License\n\nCopyright (c) 2020 Somebody\n{texts.MIT_TERMS}{texts.MIT_REST}": "MIT",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
    }
    rows = [(f"{i}/LICENSE", text) for i, text in enumerate(expected)]
    found = {r.path: r.licence for r in licenses.licence_notices(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert [found.get(path) for path, _ in rows] == list(expected.values())


def test_cosines_equal_those_of_every_pair(spark):
    said = [
        "Released under the MIT License by the authors", "This file: licensed under the Apache License, Version 2.0, as ever", "the driving licence of the town",
        "Licensed under CC BY-SA 4.0 or later", "You may get this under the Mozilla Public License, version 2.0", "GNU General Public License, version 2, June 1991",
    ]
    held = Counter(w for t in said for w in set(re.split("[^a-z0-9]+", t.lower())))
    all_pairs = {}
    for i, text in enumerate(said):
        words = set(re.split("[^a-z0-9]+", text.lower()))
        scores = [
            (_cosine(text, wording, lambda w: math.log((len(said) + 1) / (held[w] + 1)) + 1), licence)
            for licence, wording, names in texts.templates() if set(names.split()) <= words
        ]
        best = max(scores)
        if best[0] >= 0.6:
            all_pairs[str(i)] = (best[1], round(best[0], 6))
    rows = [(str(i), t) for i, t in enumerate(said)]
    got = licenses.licence_notices(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: (r.licence, round(r.cosine, 6)) for r in got} == all_pairs
    assert len(all_pairs) == 5
