"""Finds licence notices in documents by conditional compression.

A block of text that speaks of a licence is compressed once alone and once
with each template as a zstandard dictionary. The templates that save most are
then compared with the block word by word, which settles which notice it is
and how its wording differs.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher
from functools import cache

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import map_column

#: Words of which every notice has one; lines without any are never compressed.
CUE = r"licen[sc]e|copyright|permission\s+is\s+hereby|redistribution|public domain|all rights reserved"
#: Templates compared word by word, and the share of a template's words that may differ.
COMPARED, DIFFERENT = 8, 0.1
#: Words that tell licences apart, as do numbers after one of the words that announce a version.
TELLING = {"affero", "apache", "bsd", "isc", "lesser", "mit", "mozilla"}
VERSION = {"license", "v", "version"}
#: Words that may be missing or added in a wording of under ``SHORT`` words, up to ``LOOSE`` of them.
FILLERS = {"a", "an", "and", "is", "license", "of", "terms", "the", "this", "under", "version"}
SHORT, LOOSE = 10, 4
#: Words that a notice may have before its first cue.
BEFORE = 40

#: Customary wordings of notices, by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": [
        "licensed under the GNU Affero General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ],
    "BSD-2-Clause": [
        "licensed under the BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
        "are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution.",
    ],
    "BSD-3-Clause": [
        "licensed under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
        "are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder "
        "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior "
        "written permission.",
    ],
    "CC-BY-4.0": ["licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["dedicated to the public domain under CC0 1.0"],
    "GPL-2.0": [
        "licensed under the GNU General Public License, version 2",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "GPL-3.0": [
        "licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "ISC": [
        "licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": [
        "licensed under the GNU Lesser General Public License, version 2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "licensed under the GNU Lesser General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MIT": [
        "released under the MIT License",
        "licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
        '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject "
        "to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}

#: Endings of the identifiers of licences that later versions may replace.
LATER = {"AGPL-3.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0"}

WORD = re.compile(r"\w+(?:[.'-]\w+)*")
FOUND = "array<struct<license string, start int, end int, saved double, missing array<string>, added array<string>>>"


def plain(word: str) -> str:
    """A word in small letters; versions without ``v`` and ``.0``, so ``v3.0`` is 3."""
    return re.sub(r"^v(?=\d)|\.0$", "", word.lower())


def tells(words: list[str], at: int) -> bool:
    """Whether the word there is part of a licence's name or version."""
    word, before = words[at], words[at - 1] if at else ""
    return word in TELLING or (before in VERSION and word[0].isdigit()) or (before, word) == ("gnu", "library")


class Template:
    def __init__(self, license: str, text: str):
        self.license = license
        self.words = [plain(w) for w in WORD.findall(text)]
        n = len(self.words)
        self.slack = int(n * DIFFERENT) if n >= SHORT else LOOSE if n > 2 else 0
        content = " ".join(self.words).encode()
        self.with_it = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
        self.size = len(zstandard.compress(content))

    def difference(self, words: list[str]) -> tuple[int, int, list[str], list[str]] | None:
        """Where the template stands among the words, and what is missing there or added; None if it isn't there."""
        match = SequenceMatcher(None, self.words, words, autojunk=False)
        longest = match.find_longest_match()
        if not longest.size:
            return None
        slack = self.slack
        first = max(0, longest.b - longest.a - slack)
        match.set_seq2(words[first : longest.b - longest.a + len(self.words) + slack])
        same = [m for m in match.get_matching_blocks() if m.size]
        begin, end = same[0].b, same[-1].b + same[-1].size
        changes = [c for c in match.get_opcodes() if c[0] != "equal"]
        missing = [w for _, a, b, _, _ in changes for w in self.words[a:b]]
        added = [w for _, _, _, a, b in changes for w in match.b[max(a, begin) : min(b, end)]]
        if len(missing) + len(added) > slack or (len(self.words) < SHORT and not FILLERS.issuperset(missing + added)):
            return None
        other = any(tells(self.words, i) for _, a, b, _, _ in changes for i in range(a, b)) or any(
            tells(match.b, i) for _, _, _, a, b in changes for i in range(max(a, begin), min(b, end)))
        return None if other else (first + begin, first + end, missing, added)


@cache
def templates() -> list[Template]:
    identifiers = [(name, f"SPDX-License-Identifier: {name}{end}") for name in TEMPLATES for end in ("", "-only", "-or-later") if not end or name in LATER]
    return [Template(name, text) for name, text in [*((name, text) for name, texts in TEMPLATES.items() for text in texts), *identifiers]]


def words_around(text: str, done: int, cue: int, after: int) -> list[re.Match]:
    """At least ``BEFORE`` words before the cue, if there are so many behind ``done``, and ``after`` from it on, however far apart they stand."""
    reach = 8 * BEFORE
    while True:
        start = max(done, cue - reach)
        if start == done or sum(1 for _ in WORD.finditer(text, start, cue)) > BEFORE:
            break
        reach *= 4
    spans = []
    for span in WORD.finditer(text, start):
        spans.append(span)
        after -= span.end() > cue
        if not after:
            break
    return spans


def notices(text: str) -> list[dict]:
    """The notices in a text, in order; each stretch belongs to the template of which it holds most words."""
    found, done, longest = [], 0, max(len(t.words) for t in templates())
    for cue in re.finditer(CUE, text, re.IGNORECASE):
        if cue.start() < done:
            continue
        spans = words_around(text, done, cue.start(), 2 * longest)
        words = [plain(s[0]) for s in spans]
        at = next((i for i, s in enumerate(spans) if s.end() > cue.start()), 0)
        alone: dict[int, tuple[int, bytes, int]] = {}
        ranked = []
        for template in templates():
            n = len(template.words)
            if n not in alone:  # the words around the cue that a notice of this length may have
                first = max(0, at - n)
                block = " ".join(words[first : at + n]).encode()
                alone[n] = first, block, len(zstandard.compress(block))
            first, block, size = alone[n]
            ranked.append(((size - len(template.with_it.compress(block))) / template.size, first, template))
        ranked.sort(key=lambda x: -x[0])
        fitting = []
        for saved, first, template in ranked[:COMPARED]:
            difference = template.difference(words[first : at + len(template.words) + template.slack])
            if difference and difference[0] <= at - first < difference[1]:
                begin, end, missing, added = difference
                # Best: most words found, then fewest missing or added, then most saved.
                fitting.append(((len(template.words) - len(missing), -len(missing) - len(added), saved), template.license, first + begin, first + end, missing, added))
        if fitting:
            (_, _, saved), name, begin, end, missing, added = max(fitting, key=lambda x: x[0])
            done = spans[end - 1].end()
            found.append({"license": name, "start": spans[begin].start(), "end": done, "saved": saved, "missing": missing, "added": added})
    return found


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, license, start, end, saved, missing, added, exact``: one row for each notice in each whole text.

    ``start`` and ``end`` count characters. Up to a tenth of a template's words
    may be missing or added, in short ones a few words like "the terms of", but
    none of a licence's name or version; ``exact`` is true if none is. Texts without a
    notice, null and empty ones give no row; repeated rows give repeated rows.
    """
    speaking = docs.where(docs[text_col].rlike(f"(?i){CUE}"))
    found = map_column(speaking, id_col, text_col, f"notices {FOUND}", lambda: lambda texts: {"notices": [notices(t) for t in texts]})
    return found.select(id_col, F.inline("notices")).withColumn("exact", (F.size("missing") + F.size("added")) == 0)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Which licence notices do the documents hold, and how do they differ from the customary wording?"""
    return scan(spark.read.parquet(f"{tables}/documents.parquet"))
