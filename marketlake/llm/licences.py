"""Licence notices in texts.

Every text is covered by overlapping windows. A template is retrieved for a window if any of
HASHES minima over their shingles agree. A window that holds a whole template shares at least
two fifths of its shingles with it, so all minima differ with a chance below one in a million.
The template's shingles are then looked up in the window itself.

Minima can only agree in a window that holds the template's own minimal shingle. These shingles are
few and looked up first, so most of a text needs no minima at all.

Names of licences differ in a word or a number, which is a small part of a notice. So the part of
a template in square brackets must stand in the text word for word.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text import NOT_ALPHANUMERIC, encoded, slices, words


def _gnu(name: str, version: str) -> tuple[str, ...]:
    """Notices of one version of a licence of the GNU project."""
    short = "".join(word[0] for word in name.replace("GNU", "").split())
    return (
        f"under the [{short}v{version}]",
        f"[{short}v{version}] license",
        f"[{short} v{version}]",
        f"[{name} {version}]",
        f"[{name}, version {version}]",
        f"[{name} v{version}]",
        f"[version {version} of the {name}]",
        f"you can redistribute it and/or modify it under the terms of the [{name}] as published by the Free Software "
        f"Foundation, either [version {version} of the License]",
    )


#: Notices as they are published with works under each licence.
TEMPLATES = {
    "MIT": ("[MIT License]", (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction")),
    "ISC": ("[ISC License]", (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, [provided that the above copyright notice] and this permission notice appear in all copies")),
    "Apache-2.0": ("[Apache License, Version 2.0]", "[Apache License 2.0]", "[Apache 2.0] License", "[Apache License v2.0]", (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at")),
    "GPL-2.0": _gnu("GNU General Public License", "2"),
    "GPL-3.0": ("licensed under the [GNU General Public License, version 3]", *_gnu("GNU General Public License", "3")),
    "LGPL-2.0": _gnu("GNU Library General Public License", "2"),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3"),
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3"),
    "BSD-2-Clause": ("[BSD 2-Clause]", "[2-Clause BSD] License"),
    "BSD-3-Clause": ("[BSD 3-Clause]", "[3-Clause BSD] License", (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission")),
    # a notice that doesn't tell which of them is meant
    "BSD": ("[BSD License]", (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met")),
    "MPL-2.0": ("[Mozilla Public License 2.0]", "[Mozilla Public License, version 2.0]", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]",),
    "EPL-1.0": ("[Eclipse Public License v1.0]", "[Eclipse Public License, version 1.0]"),
    "EPL-2.0": ("[Eclipse Public License v2.0]", "[Eclipse Public License v. 2.0]", "[Eclipse Public License, version 2.0]", "[Eclipse Public License 2.0]"),
    "CC0-1.0": ("[CC0 1.0 Universal]", "Licensed under [CC0 1.0]", "Released under [CC0 1.0]", "[Creative Commons Zero v1.0 Universal]"),
} | {
    f"CC-{short}-4.0": (f"Licensed under [CC {short} 4.0]", f"[Creative Commons {name} 4.0 International] License")
    for short, name in {
        "BY": "Attribution",
        "BY-SA": "Attribution-ShareAlike",
        "BY-ND": "Attribution-NoDerivatives",
        "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }.items()
}
# every licence also goes by its short name in the mark that source files carry
TEMPLATES = {name: (*notices, f"[SPDX-License-Identifier: {name}]") for name, notices in TEMPLATES.items()}
SHINGLE_WORDS = 2
HASHES = 32
#: Share of a template's shingles that a text must hold.
CONTAINED = 0.85

_FOUND = "array<struct<licence:string,contained:double,first_word:int,end_word:int>>"


@dataclass
class _Template:
    licence: str
    shingles: np.ndarray
    #: The shingle with the smallest hash, for each hash function.
    minimal: np.ndarray
    #: Hashes of the words of each part that must stand in the text word for word.
    exact: list[np.ndarray]


def _functions() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(5)
    return random.integers(0, 1 << 63, HASHES, np.uint64), random.integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def _by_size(templates: dict[str, tuple[str, ...]]) -> dict[int, list[_Template]]:
    """Templates by the power of two that holds their shingles."""
    flips, factors = _functions()
    out: dict[int, list[_Template]] = {}
    for licence, notices in templates.items():
        for notice in notices:
            data, starts = encoded(pa.array([notice]))
            shingles = np.unique(words(data, starts, NOT_ALPHANUMERIC).runs(SHINGLE_WORDS)[0])
            size = max(4, 1 << (len(shingles) - 1).bit_length())
            minimal = shingles[((shingles[:, None] ^ flips) * factors).argmin(0)]
            exact = [words(*encoded(pa.array([part])), NOT_ALPHANUMERIC).hashes for part in re.findall(r"\[(.*?)\]", notice)]
            out.setdefault(size, []).append(_Template(licence, shingles, minimal, exact))
    return out


def _retrieved(shingles: np.ndarray, by_size: dict[int, list[_Template]]) -> set[tuple[int, int, int]]:
    """(size, template, first shingle) of all windows of which some minimum is that of a template."""
    flips, factors = _functions()
    # the low bits rule out nearly all shingles at once
    likely = np.zeros(1 << 16, bool)
    every = np.unique(np.concatenate([t.minimal for known in by_size.values() for t in known]))
    likely[every & np.uint64(0xFFFF)] = True
    near = np.flatnonzero(likely[shingles & np.uint64(0xFFFF)])
    near = near[np.isin(shingles[near], every)]
    found = set()
    for size, known in by_size.items():
        stride = size // 4
        width = min(size + stride, len(shingles))
        last = len(shingles) - width
        for k in range(HASHES):
            minimal = np.array([t.minimal[k] for t in known])
            here = near[np.isin(shingles[near], minimal)]
            if not len(here):
                continue
            # all windows that hold such a shingle; the last one may start anywhere, to reach the end
            begin = (here // stride * stride)[:, None] - np.arange(0, width, stride)
            begin = np.unique(np.append(begin[(begin >= 0) & (begin <= last) & (begin + width > here[:, None])], last))
            window = shingles[begin[:, None] + np.arange(width)]
            least = window[np.arange(len(begin)), ((window ^ flips[k]) * factors[k]).argmin(1)]
            for at in np.flatnonzero(np.isin(least, minimal)):
                found |= {(size, int(number), int(begin[at])) for number in np.flatnonzero(minimal == least[at])}
    return _plausible(found, shingles, by_size)


def _plausible(candidates: set[tuple[int, int, int]], shingles: np.ndarray, by_size: dict[int, list[_Template]]) -> set[tuple[int, int, int]]:
    """The candidates whose window has enough shingles of the template, repeated ones counted each
    time; all windows of a template are looked at together."""
    windows: dict[tuple[int, int], list[int]] = {}
    for size, number, begin in candidates:
        windows.setdefault((size, number), []).append(begin)
    left = set()
    for (size, number), begins in windows.items():
        own = by_size[size][number].shingles
        at = np.minimum(np.array(begins)[:, None] + np.arange(size + size // 4), len(shingles) - 1)
        enough = np.isin(shingles[at], own).sum(1) >= CONTAINED * len(own)
        left |= {(size, number, begins[i]) for i in np.flatnonzero(enough)}
    return left


def _holds(hashes: np.ndarray, part: np.ndarray) -> bool:
    """Whether the words of `part` stand in a row somewhere in `hashes`."""
    starts = np.arange(max(0, len(hashes) - len(part) + 1))
    for k, word in enumerate(part):
        starts = starts[hashes[starts + k] == word]
    return len(starts) > 0


def find(text: Column | str, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> Column:
    """Per text an array of (licence, contained, first_word, end_word): the best match of each
    licence whose template it contains by CONTAINED or more, with the range of words between the
    first and last shingle of the template. Where templates of several licences match the same
    words, the one that fits best counts. Null and empty texts have none."""
    by_size = _by_size(templates)

    def scan(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = []
        for part in slices([pa.record_batch([texts], names=["text"])], "text"):
            data, starts = encoded(part["text"])
            found = words(data, starts, NOT_ALPHANUMERIC)
            shingles, at = found.runs(SHINGLE_WORDS)
            best: dict[tuple[int, str], tuple[float, int, int]] = {}
            matches = []
            candidates = _retrieved(shingles, by_size) if len(shingles) else set()
            for size, number, begin in candidates:
                template = by_size[size][number]
                window = slice(begin, begin + size + size // 4)
                hit = np.flatnonzero(np.isin(shingles[window], template.shingles)) + begin
                for doc in np.unique(found.doc[at[hit]]):
                    own = hit[found.doc[at[hit]] == doc]
                    contained = len(np.unique(shingles[own])) / len(template.shingles)
                    span = found.hashes[at[own[0]] : at[own[-1]] + SHINGLE_WORDS]
                    if contained >= CONTAINED and all(_holds(span, part) for part in template.exact):
                        matches.append((-contained, -len(template.shingles), template.licence, int(doc), at[own]))
            taken = np.full(len(found.hashes), None, object)
            for contained, _, licence, doc, place in sorted(matches, key=lambda m: (*m[:4], m[4][0])):
                # a shingle belongs to the licence that fits best there
                free = np.array([t is None or t == licence for t in taken[place]])
                if free.any():
                    taken[place[free]] = licence
                    first, end = place[0] - found.first[doc], place[-1] - found.first[doc] + SHINGLE_WORDS
                    key = (doc, licence)
                    best[key] = max(best.get(key, (0.0, 0, 0)), (-contained, -int(first), int(end)))
            rows: list[list[dict]] = [[] for _ in range(part.num_rows)]
            for (doc, licence), (contained, first, end) in sorted(best.items()):
                rows[doc].append({"licence": licence, "contained": contained, "first_word": -first, "end_word": end})
            out += rows
        fields = [("licence", pa.string()), ("contained", pa.float64()), ("first_word", pa.int32()), ("end_word", pa.int32())]
        return pa.array(out, pa.list_(pa.struct(fields)))

    return F.arrow_udf(scan, _FOUND)(text)


def notices(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """One row per document and licence found in it: doc_id, licence, contained, first_word and
    end_word. Needs doc_id and text; repeated rows give repeated results."""
    found = docs.select("doc_id", find("text", templates).alias("found"))
    return found.select("doc_id", F.inline("found"))
