"""Licence notices in documents, by fingerprints and banded alignment.

Templates are fingerprinted by winnowing: of every few consecutive word
triples, the one with the smallest hash is kept. An inverted index of these
fingerprints finds where a document may hold a template; there the two are
aligned word by word within a band, which tolerates changed, missing and
additional words, and gives the share of the template that is present.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayline.llm.hashing import ALPHANUMERIC, hash_words, mix, text_bytes


def _gnu_notices() -> Iterator[tuple[str, str]]:
    families = [
        ("GPL", "General Public License", ["1", "2", "3"]),
        ("GPL", "Public License", ["1", "2", "3"]),  # a common short form
        ("LGPL", "Library General Public License", ["2"]),
        ("LGPL", "Lesser General Public License", ["2.1", "3"]),
        ("AGPL", "Affero General Public License", ["3"]),
        ("GFDL", "Free Documentation License", ["1.1", "1.2", "1.3"]),
    ]
    for name, title, versions in families:
        program = (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title}"
            if name != "GFDL"
            else f"Permission is granted to copy, distribute and/or modify this document under the terms of the GNU {title}"
        )
        yield name, f"This work is licensed under the GNU {title}."
        yield name, program
        for version in versions:
            full = f"{name}-{version}" if "." in version else f"{name}-{version}.0"
            yield full, f"This work is licensed under the GNU {title}, version {version}."
            yield full, f"This work is licensed under the GNU {title} v{version}."
            if name == "GFDL":
                yield full, f"{program}, Version {version}"
            else:
                yield full, f"{program} as published by the Free Software Foundation, either version {version} of the License"
                yield full, f"{program} as published by the Free Software Foundation, version {version}"


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        no_derivatives = "NoDerivatives" if version == "4.0" else "NoDerivs"
        terms = {"": "", "-SA": "-ShareAlike", "-ND": f"-{no_derivatives}", "-NC": "-NonCommercial"}
        terms |= {"-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": f"-NonCommercial-{no_derivatives}"}
        for short, long in terms.items():
            yield f"CC-BY{short}-{version}", f"Licensed under CC BY{short} {version}."
            # Words such as "International" and "Unported" may follow the version.
            yield f"CC-BY{short}-{version}", f"This work is licensed under a Creative Commons Attribution{long} {version} License."


# Customary notices of public licences.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD", "Released under the BSD License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Apache-1.1", "Licensed under the Apache Software License, Version 1.1."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License v2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v2.0."),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EUPL-1.1", "Licensed under the European Union Public Licence, Version 1.1"),
    ("EUPL-1.2", "Licensed under the European Union Public Licence, Version 1.2"),
    ("CDDL-1.0", "subject to the terms of the Common Development and Distribution License, Version 1.0"),
    ("CDDL-1.1", "subject to the terms of the Common Development and Distribution License, Version 1.1"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Artistic-2.0", "Released under the Artistic License 2.0."),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages"),
    ("WTFPL", "Do What The Fuck You Want To Public License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "Released under the Unlicense."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "This work is licensed under the Creative Commons CC0 1.0 Universal Public Domain Dedication."),
    ("ODbL-1.0", "This database is made available under the Open Database License"),
    *_gnu_notices(),
    *_creative_commons_notices(),
]
# Words that tell related licences apart: a notice without those of its template is another licence's.
TELLING = re.compile(
    r"\b(?:MIT|BSD|ISC|Apache|Mozilla|Eclipse|European|Boost|Artistic|Unlicense|CC0|GNU(?= Public)|General|Library|Lesser|Affero|Documentation|ShareAlike|"
    r"NonCommercial|NoDerivatives|NoDerivs|(?<=-)(?:SA|NC|ND)|v[0-9]{1,2}|(?<=version )[0-9]{1,2}|(?<=v\. )[0-9]{1,2}|(?<=License )[0-9]{1,2}|"
    r"(?<=BY )[0-9]{1,2}|(?<=-SA )[0-9]{1,2}|(?<=-NC )[0-9]{1,2}|(?<=-ND )[0-9]{1,2}|[0-9](?=\.[0-9] License))\b",
    re.I,
)
SHINGLE = 3
WINDOW = 3


def fingerprints(words: np.ndarray) -> np.ndarray:
    """The hash of every word triple, by its first word."""
    if len(words) < SHINGLE:
        return np.zeros(0, np.uint64)
    n = len(words) - SHINGLE + 1
    return mix(words[:n] * np.uint64(5) + words[1 : n + 1] * np.uint64(3) + words[2 : n + 2])


class TemplateIndex:
    """Winnowed fingerprints of all templates: which template, and where in it."""

    def __init__(self, templates: list[tuple[str, str]]):
        _, hashes, bounds = hash_words(*text_bytes(pa.array([text for _, text in templates], pa.string())), ALPHANUMERIC)
        self.names = [name for name, _ in templates]
        telling = [" ".join(TELLING.findall(text)) for _, text in templates]
        _, words, ends = hash_words(*text_bytes(pa.array(telling, pa.string())), ALPHANUMERIC)
        self.telling = [set(words[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        self.words = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for number, words in enumerate(self.words):
            own = fingerprints(words)
            chosen = {at + int(np.argmin(own[at : at + WINDOW])) for at in range(max(1, len(own) - WINDOW + 1))} if len(own) else set()
            for at in chosen:
                self.places.setdefault(int(own[at]), []).append((number, at))
        self.keys = np.array(sorted(self.places), dtype=np.uint64)

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Where a fingerprint occurs in a document: the word there, the template, and the word in it."""
        own = fingerprints(words)
        for at in np.flatnonzero(np.isin(own, self.keys)).tolist():
            for number, place in self.places[int(own[at])]:
                yield at, number, place


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Most template words found in order near the diagonal ``shift``: how many, the first and the last one's place.

    Of equally good alignments the shortest is taken.
    """
    # Per offset from the diagonal: matches, negated length, first and last matched word.
    nothing = (0, 0, -1, -1)
    row = [nothing] * (2 * band + 1)
    for i, word in enumerate(template.tolist()):
        following: list[tuple[int, int, int, int]] = []
        for offset in range(2 * band + 1):
            at = i + shift + offset - band
            best = row[offset + 1] if offset < 2 * band else nothing
            if following and following[-1] > best:
                best = following[-1]
            if 0 <= at < len(words) and words[at] == word:
                matches, _, first, _ = row[offset]
                first = at if first < 0 else first
                best = max(best, (matches + 1, first - at, first, at))
            elif row[offset] > best:
                best = row[offset]
            following.append(best)
        row = following
    matches, _, first, last = max(row)
    return matches, first, last


def find_licenses(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    coverage: float = 0.8,
    band: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The licence notices in every document.

    ``templates`` are pairs of a licence name and a notice of at least three
    words; words are letters and digits, A-Z as a-z. Returns a row per notice
    found: the id, ``license``, ``coverage`` (the share of the template's words
    present, at least ``coverage``) and its ``start`` and ``end`` in characters
    (end exclusive). Words that tell related licences apart, such as "Lesser" or
    a version, must be present. Where notices overlap, the one with most matched
    words is reported, of several the one with the largest share. Null and empty texts have none; repeated rows are reported each.
    """
    index = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            starts, hashes, bounds = hash_words(data, offsets, ALPHANUMERIC)
            possible = np.unique(np.searchsorted(bounds, np.flatnonzero(np.isin(fingerprints(hashes), index.value.keys)), side="right") - 1)
            found: list[tuple] = []
            for row in possible.tolist():
                own = hashes[bounds[row] : bounds[row + 1]]
                for name, share, first, last in notices(index.value, own, coverage, band):
                    begin = starts[bounds[row] + first]
                    end = starts[bounds[row] + last]
                    while end < offsets[row + 1] and ALPHANUMERIC[data[end]]:
                        end += 1
                    # Characters start at every byte that continues none.
                    inside = data[offsets[row] : end]
                    counted = np.concatenate(([0], np.cumsum((inside & 0xC0) != 0x80)))
                    found.append((batch.column(0)[row].as_py(), name, share, int(counted[begin - offsets[row]]), int(counted[-1])))
            types = (batch.schema.types[0], pa.string(), pa.float64(), pa.int64(), pa.int64())
            columns = zip(*found, strict=True) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(column), kind) for column, kind in zip(columns, types, strict=True)],
                names=[id_col, "license", "coverage", "start", "end"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, license STRING, coverage DOUBLE, start BIGINT, end BIGINT"
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(scan, schema)


def notices(index: TemplateIndex, words: np.ndarray, coverage: float, band: int) -> list[tuple[str, float, int, int]]:
    """Notices in one document's words: licence, share of the template, first and last word."""
    options, tried = [], set()
    for at, number, place in index.candidates(words):
        shift = at - place
        # Neighbouring fingerprints of one occurrence lie on nearly the same diagonal.
        if any((number, near) in tried for near in range(shift - band // 2, shift + band // 2 + 1)):
            continue
        tried.add((number, shift))
        template = index.words[number]
        matches, first, last = align(template, words, shift, band)
        if matches >= coverage * len(template) and index.telling[number] <= set(words[first : last + 1].tolist()):
            options.append((matches, matches / len(template), -(last - first), -first, number, last))
    taken: list[tuple[str, float, int, int]] = []
    for matches, share, _, first, number, last in sorted(options, reverse=True):
        first = -first
        if all(last < a or first > b for _, _, a, b in taken):
            taken.append((index.names[number], share, first, last))
    return sorted(taken, key=lambda notice: notice[2])
