"""Licence notices in texts, by the Dice coefficient of word bigrams with known templates."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caclens.llm.common import LETTERS, Tokens, map_texts, pieces, read
from caclens.llm.decontaminate import shingle_hashes, word_hashes

DICE = 0.8
#: Templates of two licences at least this close are told apart by the words that only one of them has.
ALIKE = 0.5

#: Short notices of common licences, by SPDX name.  The opening that BSD licences share is no notice of either.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so"""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version."""),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any
        later version."""),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your
        option) any later version."""),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version."""),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
        notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
        the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" """),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
        notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
        the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
        or promote products derived from this software without specific prior written permission."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]


def bigrams(words: list[str]) -> Counter:
    return Counter(zip(words, words[1:]) if len(words) > 1 else [tuple(words)])


def dice(a: Counter, b: Counter) -> float:
    return 2 * sum((a & b).values()) / max(1, sum(a.values()) + sum(b.values()))


class TemplateIndex:
    """Templates with the bigrams of which any close enough passage must hold one."""

    def __init__(self, templates: list[tuple[str, str]] = TEMPLATES):
        tokens = Tokens(pa.array([text for _, text in templates], pa.large_string()), LETTERS)
        words, hashes = tokens.words.to_pylist(), word_hashes(tokens)
        self.templates, self.places = [], defaultdict(set)
        for (name, _), a, b in zip(templates, tokens.bounds, tokens.bounds[1:]):
            own = [words[c] for c in tokens.codes[a:b]]
            if len(own) < 2:
                raise ValueError(f"a template needs two words or more: {name}")
            # at this coefficient a passage lacks under half of the bigrams: the half with the longest words will do
            rare = sorted(range(len(own) - 1), key=lambda i: (-len(own[i]) - len(own[i + 1]), i))[:len(own) // 2 + 1]
            found = shingle_hashes(hashes[a:b], 2)
            for i in rare:
                self.places[int(found[i])].add((len(self.templates), i))
            self.templates.append((name, len(own), bigrams(own)))
        self.known = np.array(sorted(self.places), np.uint64)
        # for each template: the words that it has and a template like it lacks, and the other way round
        distinct = [{word for pair in own for word in pair} for _, _, own in self.templates]
        self.rivals = [[(mine - theirs, theirs - mine) for (other, _, b), theirs in zip(self.templates, distinct)
                        if other != name and dice(a, b) >= ALIKE] for (name, _, a), mine in zip(self.templates, distinct)]

    def find(self, texts: pa.Array) -> Iterator[tuple[int, str, float, int, int]]:
        """(text's position, licence, coefficient, first word, words) of each licence notice in a text.

        A passage that holds more of the words that mark another licence, such
        as "lesser", is no notice of this one.  Of passages that overlap, the
        closest one is reported.
        """
        tokens = Tokens(texts, LETTERS)
        found = shingle_hashes(word_hashes(tokens), 2)
        windows = set()
        for at in np.flatnonzero(self.known[np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)] == found).tolist():
            text = int(np.searchsorted(tokens.bounds, at, side="right")) - 1
            first, last = int(tokens.bounds[text]), int(tokens.bounds[text + 1])
            for template, offset in self.places[int(found[at])]:
                size = self.templates[template][1]
                a, b = max(first, at - offset), min(last, at - offset + size)
                # the coefficient of a passage with n of the template's m bigrams is 2n / (n + m) at most
                if at + 2 <= last and 2 * (b - a - 1) >= DICE * (b - a + size - 2):
                    windows.add((text, a, b, template))
        close = []
        for text, a, b, template in sorted(windows):
            name, _, own = self.templates[template]
            words = tokens.words.take(pa.array(tokens.codes[a:b])).to_pylist()
            value = dice(bigrams(words), own)
            if value >= DICE and all(len(mine.intersection(words)) >= len(theirs.intersection(words)) for mine, theirs in self.rivals[template]):
                close.append((text, -value, name, a, b))
        kept: list = []  # places of reported passages, in order and apart from each other
        for text, value, name, a, b in sorted(close):
            at = bisect_left(kept, (b, 0))
            if not at or kept[at - 1][1] <= a:
                insort(kept, (a, b))
                yield text, name, -value, a - int(tokens.bounds[text]), b - a


def licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``id``, ``licence``, ``dice`` and the place in words of every licence notice found.

    Texts are compared as lower-case words of letters and digits, over
    passages of a template's size.  NULL and empty texts hold no notice, and
    repeated rows each come back.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    index = TemplateIndex(templates)

    def work(batch):
        for part in pieces(batch, 1):
            if found := list(index.find(part.column(1))):
                text, name, value, first, count = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(text)), pa.array(name), pa.array(value, pa.float64()),
                     pa.array(first, pa.int64()), pa.array(count, pa.int64())], ["id", "licence", "dice", "first_word", "n_words"])

    return map_texts(rows, f"id {rows.schema['id'].dataType.simpleString()}, licence string, dice double, "
                           "first_word long, n_words long", work)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return licences(read(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
