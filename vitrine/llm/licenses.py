"""Find licence notices in documents: winnowed fingerprints, then banded alignment.

Templates are cut into runs of words whose hashes are winnowed: of every few
neighbours the smallest is kept, in an inverted index. A document's own runs
look up candidates there. Each candidate is aligned with its template inside a
narrow band around the place that the shared run suggests.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.decontamination import Words

RUN_WORDS = 3
# One of so many neighbouring runs of a template is kept in the index.
WINDOW = 2
# How far inserted or missing words may shift the text against the template.
BAND = 6
MIN_COVERAGE = 0.8

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE "
    "USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

# Notices by SPDX identifier, as licences or their stewards word them; short licences in full, long ones by their title.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        'Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
        "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
        "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION "
        "OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0",
    ],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER,
    ],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", _BSD_CONDITIONS + _BSD_DISCLAIMER],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
}
NOTICES["CC-BY-4.0"].append("Licensed under CC BY 4.0.")
NOTICES["BSD-3-Clause"].append("Released under the BSD 3-Clause License.")

# GNU licences share their wording: SPDX identifier, name, version and date.
_GNU = [
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
]
for _id, _kind, _version, _date in _GNU:
    _name = f"GNU {_kind} Public License"
    NOTICES.setdefault(_id, []).extend([
        f"This work is licensed under the {_name}, version {_version}.",
        f"This work is licensed under the {_name} v{_version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {_name} as "
        f"published by the Free Software Foundation, either version {_version} of the License",
        f"{_name} Version {_version}, {_date}",
    ])
    if "." not in _version:
        NOTICES[_id].append(f"This work is licensed under the {_name}, version {_version}.0.")

# Names and versions that tell a notice from its neighbours: one that has them is found only where they stand too.
TELLING = [
    *(f"GNU {kind} Public License" for kind in ("General", "Lesser General", "Affero General")),
    *(f"{word} {n}" for word in ("version", "v.") for n in ("2", "2.0", "2.1", "3", "3.0")),
    *("v2", "v2.1", "v3", "Apache License", "Mozilla Public License", "MIT License", "ISC License"),
    *("BSD 2-Clause", "BSD 3-Clause", "Neither the name of"),
    *(f"{kind} 4.0" for kind in ("BY", "BY-NC", "BY-SA", "Attribution", "Attribution-NonCommercial", "Attribution-ShareAlike")),
]

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _runs(hashes: np.ndarray) -> np.ndarray:
    """A hash of every run of ``RUN_WORDS`` words."""
    n = len(hashes) - RUN_WORDS + 1
    if n < 1:
        return np.empty(0, np.uint64)
    mixed = sum(hashes[k : k + n] * _FACTORS[k] for k in range(RUN_WORDS))
    return (mixed ^ (mixed >> np.uint64(31))) * _FACTORS[0]


def align(template: list[int], text: list[int], shift: int, band: int = BAND) -> tuple[int, int, int]:
    """(matched words, first, end) of the best alignment of ``template`` near ``text[shift:]``.

    A match earns two points and a skipped word on either side costs one; only
    places within ``band`` words of the diagonal are tried.
    """
    # Each cell holds points, matches, the first matched place and the end of the last one.
    best = nothing = (0, 0, 0, 0)
    above: dict[int, tuple[int, int, int, int]] = {}
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int, int]] = {}
        for j in range(max(0, i + shift - band), min(len(text), i + shift + band + 1)):
            cell = nothing
            if text[j] == word:
                points, matched, first, _ = above.get(j - 1, nothing)
                cell = (points + 2, matched + 1, first if matched else j, j + 1)
            for side in (above.get(j), row.get(j - 1)):
                if side and side[0] - 1 > cell[0]:
                    cell = (side[0] - 1, *side[1:])
            row[j] = cell
            best = max(best, cell, key=lambda c: (c[1], c[0]))
        above = row
    return best[1:]


def _holds(words: list[int], phrase: list[int]) -> bool:
    return any(words[i : i + len(phrase)] == phrase for i in range(len(words) - len(phrase) + 1))


class Scanner:
    """The inverted index of a set of templates."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.sources = templates
        self._start()

    def _start(self) -> None:
        templates = self.sources
        self.words = Words()
        self.templates = [(name, self.words.of(text).tolist()) for name, text in templates]
        telling = [self.words.of(text).tolist() for text in TELLING]
        self.telling = [[p for p in telling if _holds(words, p)] for _, words in self.templates]
        self.index: dict[int, list[tuple[int, int]]] = {}
        for t, (_, words) in enumerate(self.templates):
            runs = _runs(self._hashes(np.array(words, np.int64)))
            kept = {i + int(runs[i : i + WINDOW].argmin()) for i in range(max(1, len(runs) - WINDOW + 1))} if len(runs) else ()
            for i in kept:
                self.index.setdefault(int(runs[i]), []).append((t, i))
        self.known = np.zeros(1 << 16, bool)
        self.known[[h >> 48 for h in self.index]] = True

    def _hashes(self, numbers: np.ndarray) -> np.ndarray:
        return np.array(self.words.hashes, np.uint64)[numbers]

    def find(self, text: str) -> list[tuple[str, int, int, float]]:
        """(name, start, end, coverage) of each notice, in code points; the best template of a name and place counts."""
        if len(self.words) > 1 << 19:
            self._start()
        words = self.words.of(text)
        runs = _runs(self._hashes(words))
        found: list[tuple[int, float, str, int, int]] = []
        tried = set()
        for at in np.nonzero(self.known[runs >> np.uint64(48)])[0].tolist():
            for t, i in self.index.get(int(runs[at]), ()):
                shift = at - i
                if (t, shift // BAND) in tried:
                    continue
                tried.add((t, shift // BAND))
                name, template = self.templates[t]
                low = max(0, shift - BAND)
                near = words[low : shift + len(template) + 2 * BAND].tolist()
                matched, first, end = align(template, near, shift - low)
                if matched >= MIN_COVERAGE * len(template) and all(_holds(near[first:end], p) for p in self.telling[t]):
                    found.append((matched, matched / len(template), name, low + first, low + end))
        kept: list[tuple[str, int, int, float]] = []
        for _, coverage, name, first, end in sorted(found, key=lambda f: (-f[0], -f[1], f[3], f[2])):
            if not any(first < e and s < end for _, s, e, _ in kept):
                kept.append((name, first, end, coverage))
        if not kept:
            return []
        places = [m.span() for m in re.finditer(r"\S+", text) if self.words[m[0]]]
        return sorted(((n, places[s][0], places[e - 1][1], c) for n, s, e, c in kept), key=lambda f: f[1])


def _templates() -> list[tuple[str, str]]:
    return [(name, text) for name, texts in NOTICES.items() for text in dict.fromkeys(texts)]


@lru_cache(maxsize=1)
def _scanner(templates: tuple[tuple[str, str], ...]) -> Scanner:
    """One index per Python worker, so that known words outlive a task."""
    return Scanner(list(templates))


def find_licenses(
    docs: DataFrame,
    templates: list[tuple[str, str]] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, n_licenses, licenses) per row; each licence has name, start, end and coverage.

    ``templates`` are (name, notice) pairs, the built-in notices by default. A
    notice counts if 80 % of its words are matched in order, and the names and
    versions in it (``TELLING``) are matched whole. Where notices
    overlap, the one with more matched words is reported. Null texts have none.
    """
    wanted = tuple(templates if templates is not None else _templates())
    fields = ("name", "start", "end", "coverage")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = _scanner(wanted)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                found = [[dict(zip(fields, f)) for f in scanner.find(t or "")] for t in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "n_licenses": list(map(len, found)), "licenses": found})

    # Ids travel as text: pandas would turn a nullable number into a float.
    picked = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    out = picked.mapInPandas(
        run, "doc_id string, n_licenses long, licenses array<struct<name:string,start:long,end:long,coverage:double>>"
    )
    return out.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))
