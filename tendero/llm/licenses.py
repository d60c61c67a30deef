"""Licence notices inside documents.

A notice of up to eight words is found by a hash of its whole word sequence.
Longer ones may be altered a little: overlapping windows as long as a notice are
compared with it by MinHash, and windows that share the values of a band are
candidates. An exact comparison of five-word shingles then decides and finds the
place of the notice. Of notices that overlap, the one with most words there wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame

from tendero.session import ship_package

SHINGLE = 5
CONTAINMENT = 0.8
# Longest notice compared as a whole, in words. It has four shingles, and four
# fifths of up to four shingles are all of them.
WHOLE = 8
# Windows start a quarter of a notice apart, so one of them covers all but an
# eighth of any notice. If four fifths of its shingles are there, the two have a
# Jaccard similarity of 0.5 at least, and 20 bands of 2 values meet in one band
# with a probability of 1 - (1 - 0.5 ** 2) ** 20 = 99.7 %.
BANDS, ROWS = 20, 2
# Words whose windows are hashed together.
WORDS_AT_ONCE = 50_000
WORDS_REMEMBERED = 500_000

NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "All rights reserved": "All rights reserved.",
    "MIT grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "GPL grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "General Public License as published by the Free Software Foundation",
    "LGPL grant": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                  "Lesser General Public License as published by the Free Software Foundation",
    "AGPL grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                  "Affero General Public License as published by the Free Software Foundation",
    "BSD conditions": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                      "provided that the following conditions are met",
    "ISC grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                 "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "BSL-1.0 grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                     "software and accompanying documentation covered by this license",
    "Zlib grant": "Permission is granted to anyone to use this software for any purpose, including commercial "
                  "applications, and to alter it and redistribute it freely",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
# Other usual wordings, mostly the names that any sentence about a licence has.
WORDINGS = {
    "Apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0", "Apache License v2.0", "Apache License v2", "Apache 2.0 License",
                   "Apache 2 License", "Apache Software License 2.0", "Apache Software License, Version 2.0", "under Apache 2.0",
                   "under the Apache 2.0"),
    "Apache": ("Apache License", "Apache Software License"),
    "MIT": ("MIT License", "MIT Licence", "MIT licensed", "Expat License", "licensed under MIT"),
    "BSD": ("BSD License", "BSD Licence", "BSD licensed", "BSD-style license"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"),
    "ISC": ("ISC License", "ISC Licence"),
    "BSL-1.0": ("Boost Software License",),
    "Zlib": ("zlib License", "zlib/libpng License"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0",
                "Mozilla Public License, version 2.0", "MPL 2.0"),
    "MPL": ("Mozilla Public License",),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License, version 2.0"),
    "EPL": ("Eclipse Public License",),
    "GFDL": ("GNU Free Documentation License",),
    "OFL-1.1": ("SIL Open Font License",),
    "ODbL-1.0": ("Open Database License",),
    "Artistic": ("Artistic License",),
    "Unlicense": ("The Unlicense",),
    "CC0-1.0": ("CC0 1.0", "CC0 license", "under CC0", "Creative Commons Zero", "publicdomain/zero/1.0"),
    "Public domain": ("in the public domain", "into the public domain", "dedicated to the public domain"),
    "Creative Commons": ("Creative Commons License", "Creative Commons Licence"),
    "All rights reserved": ("All right reserved", "Alle Rechte vorbehalten", "Todos los derechos reservados", "Tous droits réservés",
                            "Tutti i diritti riservati", "Todos os direitos reservados"),
}


def usual_wordings() -> Iterator[tuple[str, str]]:
    """Names and texts of ``NOTICES`` and ``WORDINGS``, the identifiers put in
    source files, and the GNU and Creative Commons licences by version."""
    yield from NOTICES.items()
    for name, texts in WORDINGS.items():
        yield from ((name, text) for text in texts)
    ids = {name for name in (*NOTICES, *WORDINGS) if " " not in name}
    for short, long, versions in (("GPL", "General Public License", "123"), ("AGPL", "Affero General Public License", "3"),
                                  ("LGPL", "Lesser General Public License", ("2.1", "3")), ("LGPL", "Library General Public License", "2")):
        yield from ((short, text) for text in (f"GNU {long}", f"GNU {short}", f"{short} license", f"under the {short}"))
        for version in versions:
            full = version if "." in version else f"{version}.0"
            ids.add(f"{short}-{full}")
            for name in (f"GNU {long}", f"GNU {short}", short):
                yield from ((f"{short}-{full}", f"{name}{sign}{version}") for sign in (" ", " v", " version ", " v. "))
            yield f"{short}-{full}", f"{short}v{version}"
    for kind, long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                       ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                       ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            # Without "Creative", the longest name is still compared as a whole.
            for text in (f"CC {kind} {version}", f"Commons {kind} {version}", f"licenses/{kind}/{version}", f"Commons {long} {version}",
                         f"Commons {long.replace('NonC', 'Non-C').replace('ShareA', 'Share-A').replace('NoD', 'No-D')} {version}"):
                yield f"CC-{kind}-{version}", text
        yield f"CC-{kind}", f"CC {kind}"
        yield f"CC-{kind}", f"Creative Commons {long}"
    yield from ((name, f"SPDX-License-Identifier: {name}") for name in sorted(ids))


WORD = re.compile(r"[^\W_]+")


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > WORDS_REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return value


def sequences(hashes: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of all sequences of one word, of two, and so on."""
    out = np.zeros(len(hashes), np.uint64)
    for width in range(1, min(longest, len(hashes)) + 1):
        out = (out[:len(hashes) - width + 1] ^ hashes[width - 1:]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
        yield width, out


class NoticeFinder:
    """Finds notices in the words of many texts."""

    def __init__(self, notices: Iterable[tuple[str, str]]) -> None:
        self.word_hashes = WordHashes()
        self.whole: dict[int, dict[int, str]] = {}
        # Which first 16 bits the hashes of whole notices have, by their words.
        self.known = np.zeros((WHOLE + 1, 1 << 16), bool)
        self.notices: dict[int, list[tuple[str, np.ndarray, np.ndarray]]] = {}
        self.longest = 1
        rng = np.random.default_rng(7)
        self.factors = rng.integers(1, 1 << 32, BANDS * ROWS, np.uint64).astype(np.uint32) | np.uint32(1)
        for name, text in notices:
            words = self.hashed(text)
            if not len(words):
                raise ValueError(f"a notice needs a word: {name}")
            self.longest = max(self.longest, len(words))
            hashes = dict(sequences(words, WHOLE))
            if len(words) <= WHOLE:
                whole = int(hashes[len(words)][0])
                self.whole.setdefault(len(words), {}).setdefault(whole, name)
                self.known[len(words), whole >> 48] = True
            else:
                own = hashes[SHINGLE]
                bands = self.bands(self.least(own, len(own)), len(own), len(own))[:, 0]
                self.notices.setdefault(len(own), []).append((name, np.unique(own), bands))

    def hashed(self, text: str | None) -> np.ndarray:
        words = WORD.findall((text or "").lower())
        return np.fromiter(map(self.word_hashes.__getitem__, words), np.uint64, len(words))

    def least(self, found: np.ndarray, longest: int) -> list[np.ndarray]:
        """Least values of windows of 1, 2, 4 ... shingles, one row for each
        MinHash function. Shingles of the gap between texts never are the least."""
        mixed = (found >> np.uint64(32)).astype(np.uint32)
        mixed = mixed[None, :] * self.factors[:, None]
        mixed ^= mixed >> np.uint32(15)
        mixed[:, found == 0] = np.uint32(0xFFFFFFFF)
        levels = [mixed]
        while 2 << len(levels) - 1 <= longest:
            half = 1 << len(levels) - 1
            levels.append(np.minimum(levels[-1][:, :-half], levels[-1][:, half:]))
        return levels

    @staticmethod
    def bands(levels: list[np.ndarray], width: int, step: int) -> np.ndarray:
        """Band keys of the windows of ``width`` shingles, ``step`` apart."""
        level = levels[width.bit_length() - 1]
        rest = width - (1 << width.bit_length() - 1)
        least = np.minimum(level[:, :level.shape[1] - rest:step], level[:, rest::step]).astype(np.uint64).reshape(BANDS, ROWS, -1)
        return (least[:, 0] << np.uint64(32)) | least[:, 1]

    def candidates(self, words: np.ndarray) -> Iterator[tuple[float, int, int, str, float]]:
        """Words there, first word, end, name and containment of all notices."""
        found = np.zeros(0, np.uint64)
        for width, hashes in sequences(words, WHOLE):
            if width == SHINGLE:
                found = hashes
            if names := self.whole.get(width):
                for first in np.flatnonzero(self.known[width][hashes >> np.uint64(48)]).tolist():
                    if name := names.get(int(hashes[first])):
                        yield width, first, first + width, name, 1.0
        widths = [w for w in self.notices if w <= len(found)]
        levels = self.least(found, max(widths)) if widths else []
        for width in widths:
            step = width // 4
            keys = self.bands(levels, width, step)
            for name, own, bands in self.notices[width]:
                after = 0
                for window in np.flatnonzero((keys == bands[:, None]).any(axis=0)):
                    start = max(int(window) * step - step, after)
                    near = np.isin(found[start:int(window) * step + width + step], own)
                    share = len(np.unique(found[start:start + len(near)][near])) / len(own)
                    if share >= CONTAINMENT:
                        first = start + int(near.argmax())
                        after = first + width
                        yield share * (width + SHINGLE - 1), first, after + SHINGLE - 1, name, share

    def find(self, words: np.ndarray) -> Iterator[tuple[str, int, float]]:
        """Name, first word and containment of each notice in hashed words."""
        taken = np.zeros(len(words), bool)
        for _, first, end, name, share in sorted(self.candidates(words), key=lambda c: (-c[0], c[1])):
            if not taken[first:end].any():
                taken[first:end] = True
                yield name, first, share


def license_notices(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """Every notice found in documents (doc_id, text): doc_id, license,
    first_word (place in the text, from 0) and containment, the share of the
    notice's five-word shingles that are there (0.8 at least; 1 for notices of
    up to eight words, which are found only whole).

    Words are compared without case and punctuation. A licence that is only
    mentioned by its name counts too. Null and empty texts have no notices;
    repeated rows give repeated results."""
    ship_package(docs.sparkSession)
    wanted = list(usual_wordings() if notices is None else notices.items())

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(wanted)
        # Words seen around each part of a long text, and between two texts.
        margin = 2 * finder.longest
        gap = np.zeros(margin, np.uint64)

        def flush(parts: list[tuple[int, int, int, np.ndarray]]) -> pd.DataFrame:
            ends = np.cumsum([len(run) + margin for *_, run in parts])
            rows = []
            for name, first, share in finder.find(np.concatenate([x for *_, run in parts for x in (run, gap)])):
                doc_id, at, start, run = parts[n := int(np.searchsorted(ends, first, "right"))]
                place = start + first - int(ends[n]) + len(run) + margin
                if at <= place < at + WORDS_AT_ONCE:  # else another part of the text has it
                    rows.append((doc_id, name, place, share))
            return pd.DataFrame(rows, columns=["doc_id", "license", "first_word", "containment"])

        for batch in batches:
            parts, size = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                own = finder.hashed(text)
                for at in range(0, len(own), WORDS_AT_ONCE):
                    start = max(at - margin, 0)
                    parts.append((doc_id, at, start, own[start:at + WORDS_AT_ONCE + margin]))
                    size += len(parts[-1][-1])
                    if size >= WORDS_AT_ONCE:
                        yield flush(parts)
                        parts, size = [], 0
            if parts:
                yield flush(parts)

    return docs.select("doc_id", "text").mapInPandas(scan, "doc_id long, license string, first_word long, containment double")
