"""Licence notices in documents, recognised sentence by sentence.

A text is reduced to its words, so comment marks, punctuation and the places
where lines wrap don't matter, and known licence sentences are looked up in it.
A licence is found where the identifiers of its rule follow one another in
order, with at most ``MAX_GAP`` other sentences in between.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.word_hashes import ALPHANUMERIC

MAX_GAP = 2
_GNU = "... is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation{} "
_LATER = "either version {} of the License, or (at your option) any later version."
# Names of programs and owners differ: a sentence with ``...`` at an end is known by the rest of it.
SENTENCES = {
    "apache-2": "Licensed under the Apache License, Version 2.0.",
    "apache-2-long": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-copy-https": "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0",
    "asf-2": "The ASF licenses this file to You under the Apache License, Version 2.0 ...",
    "mit": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-notice-next": "The above copyright notice and this permission notice (including the next paragraph) shall be included in all copies or substantial portions of the Software.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "... may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-style": "... governed by a BSD-style license that can be found in the LICENSE file.",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "gpl-3": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": _GNU.format(":", "General Public License", ",") + _LATER.format(3),
    "gpl-2-later": _GNU.format(";", "General Public License", ";") + _LATER.format(2),
    "gpl-2-only": _GNU.format(";", "General Public License", ";") + "version 2 of the License.",
    "gpl-2-as": "... under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "lgpl-2.1-later": _GNU.format(";", "Lesser General Public License", ";") + _LATER.format("2.1"),
    "lgpl-3-later": _GNU.format(":", "Lesser General Public License", ",") + _LATER.format(3),
    "agpl-3-later": _GNU.format(":", "Affero General Public License", ",") + _LATER.format(3),
    "no-warranty": "... is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "boost-1": "Distributed under the Boost Software License, Version 1.0.",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0.",
    "cc-by-4": "Licensed under CC BY 4.0.",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0.",
}
RULES = [
    ("Apache-2.0", ["apache-2"]),
    ("Apache-2.0", ["apache-2-long", "apache-copy"]),
    ("Apache-2.0", ["apache-2-long", "apache-copy-https"]),
    ("Apache-2.0", ["asf-2"]),
    ("MIT", ["mit"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant", "mit-notice-next"]),
    ("ISC", ["isc"]),
    ("ISC", ["isc-and"]),
    ("0BSD", ["0bsd"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-style"]),
    ("MPL-2.0", ["mpl-2"]),
    ("GPL-2.0-only", ["gpl-2-only"]),
    ("GPL-2.0-only", ["gpl-2-as"]),
    ("GPL-2.0-or-later", ["gpl-2-later"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-later"]),
    ("LGPL-3.0-or-later", ["lgpl-3-later"]),
    ("AGPL-3.0-or-later", ["agpl-3-later"]),
    ("Unlicense", ["unlicense"]),
    ("BSL-1.0", ["boost-1"]),
    ("GPL-3.0-only", ["gpl-3"]),
    ("GPL-3.0-or-later", ["gpl-free", "no-warranty"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
]
_OTHER = rb"[^0-9A-Za-z\x80-\xff]"
# A full stop or a line without words ends a sentence; a known one may also begin and end with a line.
_BREAK = re.compile(rb"((?<=[.!?])\s+|(\n(?:[^0-9A-Za-z\x80-\xff\n]*\n)+))|[\r\n]+")
_LINE_MARK = re.compile(_OTHER + rb"*(?:dnl|rem)\s", re.IGNORECASE)


def _words(sentence: bytes) -> bytes:
    return b" ".join(sentence.translate(ALPHANUMERIC).replace(b"\0", b" ").split())


def _opening(known: list[bytes]) -> re.Pattern:
    """Finds texts that may hold a known sentence, by its first three words."""
    between = rb"(?:" + _OTHER + rb"|(?<=\W)(?:dnl|rem)\s)+"
    heads = sorted({between.join(map(re.escape, words.split()[:3])) for words in known}, reverse=True)
    return re.compile(rb"(?<![0-9a-z\x80-\xff])(?:" + rb"|".join(heads) + rb")", re.IGNORECASE)


def _sentences(text: bytes) -> tuple[bytes, list[int], list[int], set[int]]:
    """All words, each between spaces; where lines and sentences begin, the sentence number there, and where they end."""
    parts, begins, numbers, ends = [b" "], [], [], set()
    at, number, last = 0, 0, 0
    for found in [*_BREAK.finditer(text), None]:
        piece = text[last:found.start() if found else len(text)]
        words = _words(_LINE_MARK.sub(b"", piece, count=1) if _LINE_MARK.match(piece) else piece)
        if words:
            parts.append(words + b" ")
            begins.append(at)
            numbers.append(number)
            at += len(words) + 1
            ends.add(at)
        if found:
            last = found.end()
            number += found[1] is not None
            if found[2]:  # no sentence goes on behind a line without words
                parts.append(b"\n ")
                at += 2
    return b"".join(parts), begins, numbers, ends


def _scan(sentences: dict[str, str], rules: list[tuple[str, list[str]]], max_gap: int):
    known = [(name, b" " + _words(text.encode()) + b" ", text.startswith("..."), text.endswith("...")) for name, text in sentences.items()]
    opening = _opening([words for _, words, _, _ in known])

    def find(text: bytes) -> list[tuple[int, int, str]]:
        """Place, sentence number and name of every known sentence, in order."""
        words, begins, numbers, ends = _sentences(text)
        lines, seen = set(begins), []
        for name, sentence, open_begin, open_end in known:
            at = words.find(sentence)
            while at >= 0:
                if (open_begin or at in lines) and (open_end or at + len(sentence) - 1 in ends):
                    seen.append((at, numbers[bisect_right(begins, at) - 1], name))
                at = words.find(sentence, at + 1)
        return sorted(seen)

    def scan(text: pa.Array) -> pa.Array:
        out = []
        for t in text.cast(pa.binary()).to_pylist():
            seen = [(i, name) for _, i, name in find(t)] if t and opening.search(t) else []
            found, fitting = [], defaultdict(list)
            for licence, rule in rules if seen else []:
                for start, (first, name) in enumerate(seen):
                    last, need = first, 1
                    if name != rule[0]:
                        continue
                    for at in range(start + 1, len(seen)):
                        i, other = seen[at]
                        if need == len(rule) or i - last > max_gap + 1:
                            break
                        if other == rule[need]:
                            last, need = i, need + 1
                    if need == len(rule):
                        fitting[start].append(rule)
                        found.append((start, rule, {"license": licence, "first_sentence": first, "last_sentence": last}))
            # A notice that goes on to fit a longer rule is of that licence only.
            whole = [notice for start, rule, notice in found
                     if not any(len(r) > len(rule) and r[:len(rule)] == rule for r in fitting[start])]
            out.append(sorted(whole, key=lambda x: (x["first_sentence"], x["license"])))
        return pa.array(out, pa.list_(pa.struct([("license", pa.string()), ("first_sentence", pa.int32()),
                                                 ("last_sentence", pa.int32())])))
    return scan


def scan_licenses(documents: DataFrame, sentences: dict[str, str] | None = None,
                  rules: list[tuple[str, list[str]]] | None = None, max_gap: int = MAX_GAP) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): licenses (distinct, sorted) and notices.

    A notice has license, first_sentence and last_sentence, counted from 0.
    Sentences end at ``.``, ``!`` or ``?`` before white space, and at lines without
    words; a known sentence is also found where it begins or ends with a line.
    Texts that are null, empty or hold no known sentence give empty arrays.
    """
    scan = F.arrow_udf(_scan(sentences or SENTENCES, rules or RULES, max_gap),
                       "array<struct<license:string,first_sentence:int,last_sentence:int>>")
    return (documents.select("doc_id", scan("text").alias("notices"))
            .select("doc_id", F.array_sort(F.array_distinct(F.col("notices.license"))).alias("licenses"), "notices"))
