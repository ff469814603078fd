"""Find license notices in texts, exact or slightly edited.

A notice and a text are compared as sets of three-word shingles. A window of the
text, as long as the notice, matches if it holds ``CONTAINED`` of the notice's
shingles.

1. Most of a corpus is ruled out first, without loss: of each notice a few rare words
   are *anchors*, chosen until so many shingles hold one that a window without any can't
   reach ``CONTAINED``. Only pieces of text with an anchor go on.
2. MinHash bands retrieve notices: every window, at each length that notices have, gives its
   smallest shingle under each of ``BANDS`` hash functions and meets the notices with
   the same one. A window that holds a share c of a notice has the same smallest
   shingle with chance c / (2 - c), so one that matches is missed by all bands with
   a chance of at most 3 ** -``BANDS``, about 1 in 6,500; an exact notice never is.
3. The shingles of the notices retrieved are counted exactly in each window of the piece.

Everything is Spark's own expressions and joins. The notices are a bounded table, as is
their join's broadcast side.

Defined cases: words are runs of letters and digits in lower case; a null text has none;
notices shorter than three words are ignored; a notice found twice in a text is reported
twice, copies of a row each on its own; a null id passes through.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.llm.tables import stored

#: Names of licenses as notices give them, by SPDX identifier.
NAMES = {
    "MIT": ("MIT License", "MIT Licence", "Expat License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache Software License 2.0"),
    "Apache-1.1": ("Apache Software License, Version 1.1",),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GNU GPLv3", "GPLv3 license", "GPL-3.0 license"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GNU GPLv2", "GPLv2 license", "GPL-2.0 license"),
    "GPL": ("GNU General Public License", "GNU GPL", "GPL license"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "GNU LGPL v3", "GNU LGPLv3", "LGPLv3 license"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPL v2.1", "GNU LGPLv2.1", "LGPLv2.1 license"),
    "LGPL-2.0": ("GNU Library General Public License, version 2",),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL license"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "GNU AGPL v3", "GNU AGPLv3", "AGPLv3 license"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL license"),
    "GFDL": ("GNU Free Documentation License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"),
    "MPL-1.1": ("Mozilla Public License Version 1.1", "Mozilla Public License 1.1"),
    "BSD": ("BSD License", "BSD-style license"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License"),
    "ISC": ("ISC License",),
    "Zlib": ("zlib License", "zlib/libpng License"),
    "Unlicense": ("Unlicense",),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, version 2.0"),
    "EPL-1.0": ("Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, version 1.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0", "Boost Software License"),
    "CDDL-1.0": ("Common Development and Distribution License",),
    "EUPL-1.2": ("European Union Public Licence", "EUPL, Version 1.2", "EUPL v1.2"),
    "OFL-1.1": ("SIL Open Font License, Version 1.1", "SIL Open Font License 1.1", "SIL Open Font License"),
    "Artistic-2.0": ("Artistic License 2.0", "Artistic License, Version 2.0"),
    "PostgreSQL": ("PostgreSQL License",),
    "MS-PL": ("Microsoft Public License",),
    "WTFPL": ("WTFPL",),
    "CC0-1.0": ("CC0 license",),
}
#: Identifiers in tags, besides those of ``NAMES`` and Creative Commons.
TAGS = {"GPL-3.0-only": "GPL-3.0", "GPL-3.0-or-later": "GPL-3.0", "GPL-2.0-only": "GPL-2.0", "GPL-2.0-or-later": "GPL-2.0", "LGPL-3.0-only": "LGPL-3.0", "LGPL-3.0-or-later": "LGPL-3.0", "LGPL-2.1-only": "LGPL-2.1", "LGPL-2.1-or-later": "LGPL-2.1", "AGPL-3.0-only": "AGPL-3.0", "AGPL-3.0-or-later": "AGPL-3.0", "0BSD": "0BSD", "MIT-0": "MIT-0"}
GNU = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
#: Standard headers and passages by which a license's own text is known.
PASSAGES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("GPL-3.0", GNU.format("General Public License", "3")),
    ("GPL-2.0", GNU.format("General Public License", "2")),
    ("LGPL-3.0", GNU.format("Lesser General Public License", "3")),
    ("LGPL-2.1", GNU.format("Lesser General Public License", "2.1")),
    ("AGPL-3.0", GNU.format("Affero General Public License", "3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Zlib", "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("PostgreSQL", "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted"),
    ("WTFPL", "Do What The Fuck You Want To Public License"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
)


def _creative_commons() -> list[tuple[str, str]]:
    parts = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    out = []
    for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        name = "-".join(parts[c] for c in code.split("-"))
        for version in ("4.0", "3.0", "2.5", "2.0", "1.0"):
            texts = [f"Licensed under CC {code} {version}", f"CC {code} {version}", f"Creative Commons {name} {version}", f"creativecommons.org/licenses/{code}/{version}"]
            if "ND" in code and version < "4":
                texts.append(f"Creative Commons {name.replace('Derivatives', 'Derivs')} {version}")
            out += [(f"CC-{code}-{version}", text) for text in texts]
    return out


#: Usual notices, by SPDX identifier; a name counts after "under the" and "terms of the", an identifier in its tag.
NOTICES = (
    *PASSAGES, *_creative_commons(),
    *((key, f"{before} the {name}") for key, names in NAMES.items() for name in names for before in ("under", "terms of")),
    *((key, f"SPDX-License-Identifier: {tag}") for tag, key in ({k: k for k in NAMES} | TAGS | {k: k for k, _ in _creative_commons()}).items()),
)
WORD = r"[\p{L}\p{N}]+"
SHINGLE, CONTAINED = 3, 0.8
#: Hash functions, each a band of its own, and the number of windows that begin in one piece of text.
BANDS, PIECE = 8, 64
#: Words of notices that are frequent in any text; they are anchors only if nothing else is left.
FREQUENT = frozenset("a above all and any appear are as at be by copy covered damages distribute express for form free from general granted has held hereby in international is its later may mit modify no not obtaining of option or organization person products public provided published purpose released rights source specific subject terms that the this to under universal use used version want will with without work written you".split())


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def anchors(notices: tuple[tuple[str, str], ...]) -> tuple[str, ...]:
    """Words of which every window that matches a notice holds at least one."""
    chosen: set[str] = set()
    for _, text in notices:
        words = _words(text)
        shingles = {tuple(words[i: i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)}
        for word in sorted(set(words), key=lambda w: (w in FREQUENT, w not in chosen, -len(w), w)):
            if sum(bool(chosen & set(s)) for s in shingles) > (1 - CONTAINED) * len(shingles) + 1e-9:
                break
            chosen.add(word)
    return tuple(sorted(chosen))


def _shingles(words):
    size = F.greatest(F.size(words) - SHINGLE + 1, F.lit(0))
    return F.transform(F.slice(words, 1, size), lambda w, i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE))))


def _templates(spark: SparkSession, notices: tuple[tuple[str, str], ...]) -> DataFrame:
    rows = [(k, name, _words(text)) for k, (name, text) in enumerate(notices) if len(_words(text)) >= SHINGLE]
    table = spark.createDataFrame(rows, "notice int, license string, words array<string>")
    return table.select("notice", "license", F.size("words").alias("n_words"), F.array_distinct(_shingles(F.col("words"))).alias("shingles"))


def _banded(rows: DataFrame) -> DataFrame:
    """``rows`` once for each band, with its hashes of the ``shingles``."""
    rows = rows.withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(BANDS))))
    return rows.withColumn("hashes", F.transform("shingles", lambda s: F.xxhash64("band", s)))


def _window_bands(pieces: DataFrame, lengths: list[int]) -> DataFrame:
    """``band``, ``n_words`` and ``least``, the smallest hash, of all windows of the given lengths in words."""
    def smaller(column: str, apart: int):
        return F.transform(column, lambda x, i: F.least(x, F.get(F.col(column), i + apart)))

    # the smallest of 2, 4, 8 ... hashes in a row; two such runs cover any other length
    rows, run = _banded(pieces).withColumnRenamed("hashes", "least_1"), 1
    while 2 * run <= max(lengths) - SHINGLE + 1:
        rows, run = rows.withColumn(f"least_{2 * run}", smaller(f"least_{run}", run)), 2 * run

    def windows(n_words: int):
        n = n_words - SHINGLE + 1
        run = 1 << (n.bit_length() - 1)
        least = F.slice(smaller(f"least_{run}", n - run), 1, F.greatest(F.size("shingles") - n + 1, F.lit(0)))
        return F.struct(F.lit(n_words).alias("n_words"), F.array_distinct(least).alias("least"))

    rows = rows.select("row", "start", "band", F.explode(F.array(*map(windows, lengths))).alias("w"))
    return rows.select("row", "start", "band", "w.n_words", F.explode("w.least").alias("least"))


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """One row for each notice found: ``doc_id``, ``license``, ``first_word`` (from 0), ``n_words``,
    ``contained`` (the share of its shingles there) and ``found``, the words."""
    templates, rare = _templates(docs.sparkSession, notices), anchors(notices)
    lengths = sorted({n for n in (len(_words(t)) for _, t in notices) if n >= SHINGLE}) or [SHINGLE]
    t, pattern = F.lower(F.col(f"`{text}`")), r"(?<![\p{L}\p{N}])(?:" + "|".join(rare) + r")(?![\p{L}\p{N}])"
    held = docs.select(F.col(f"`{doc_id}`").alias("doc"), t.alias("t")).where(F.rlike("t", F.lit(pattern)))
    held = stored(held.select(F.monotonically_increasing_id().alias("row"), "doc", F.regexp_extract_all("t", F.lit(WORD), F.lit(0)).alias("words")), "license-texts")

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(PIECE))
    cut = F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice("words", s + 1, PIECE + max(lengths) - 1).alias("words")))
    cut = F.filter(cut, lambda p: F.arrays_overlap(p["words"], F.array(*map(F.lit, rare)).cast("array<string>")))
    pieces = held.select("row", F.size("words").alias("size"), F.explode(cut).alias("p"))
    pieces = stored(pieces.select("row", "size", "p.start", _shingles(F.col("p.words")).alias("shingles")), "license-pieces")

    bands = _banded(templates).select("notice", "n_words", "band", F.array_min("hashes").alias("least"))
    retrieved = _window_bands(pieces, lengths).join(F.broadcast(bands), ["band", "n_words", "least"]).select("row", "start", "notice").distinct()

    wanted = templates.select("notice", "license", "n_words", F.size("shingles").alias("wanted"), F.explode("shingles").alias("shingle"))
    hits = pieces.select("row", "size", "start", F.posexplode("shingles").alias("at", "shingle")).join(F.broadcast(wanted), "shingle")
    hits = hits.join(retrieved, ["row", "start", "notice"]).withColumn("at", F.col("start") + F.col("at"))
    # the windows that begin in the piece and hold the shingle
    low, high = F.greatest(F.col("at") - F.col("n_words") + SHINGLE, "start"), F.least("at", F.col("size") - F.col("n_words"), F.col("start") + PIECE - 1)
    windows = hits.where(low <= high).withColumn("first_word", F.explode(F.sequence(low, high)))
    met = windows.groupBy("row", "first_word", "notice", "license", "n_words", "wanted").agg(F.count_distinct("shingle").alias("n"))
    met = met.where(F.col("n") >= F.col("wanted") * CONTAINED - 1e-9)
    best = _best(met.withColumn("contained", F.col("n") / F.col("wanted"))).groupBy("row").agg(F.collect_list("match").alias("matches"))
    found = lambda m: F.array_join(F.slice("words", m["first_word"] + 1, m["n_words"]), " ")
    best = held.join(best, "row").select("doc", F.explode(F.transform("matches", lambda m: F.struct(m.alias("match"), found(m).alias("found")))).alias("x"))
    return best.select(F.col("doc").alias(doc_id), "x.match.license", F.col("x.match.first_word").cast("long").alias("first_word"), F.col("x.match.n_words").cast("long").alias("n_words"), (-F.col("x.match.lacks")).alias("contained"), "x.found")


def _best(met: DataFrame) -> DataFrame:
    """Matches that don't overlap: taken by largest share, then the longest, then the first, unless
    they overlap one that was taken before.

    Each run of overlapping matches has a string of bytes, one for each of its words: 0 is free, 2 is the
    first word of a match taken, 1 another."""
    same = met.groupBy("row", "first_word", "n_words").agg(
        F.min(F.struct((-F.col("contained")).alias("lacks"), "notice", "license")).alias("best"))
    by_start = Window.partitionBy("row").orderBy("first_word", "n_words")
    end = F.col("first_word") + F.col("n_words")
    reach = F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    same = same.withColumn("new", F.when(F.col("first_word") < reach, 0).otherwise(1)).withColumn("run", F.sum("new").over(by_start))
    match = F.struct("best.lacks", (-F.col("n_words")).alias("short"), "first_word", "n_words", "best.license")
    runs = same.groupBy("row", "run").agg(F.min("first_word").alias("start"), F.max(end).alias("end"), F.sort_array(F.collect_list(match)).alias("matches"))

    of = lambda digit, n: F.repeat(F.lit(digit), n).cast("binary")
    mark = lambda m: F.concat(F.lit("2").cast("binary"), of("1", m["n_words"] - 1))
    place = lambda m: m["first_word"] - F.col("start") + 1
    free = lambda words, m: F.substring(words, place(m), m["n_words"]) == of("0", m["n_words"])
    words = F.aggregate("matches", of("0", F.col("end") - F.col("start")), lambda w, m: F.when(free(w, m), F.overlay(w, mark(m), place(m))).otherwise(w))
    whole = lambda m: (F.substring("words", place(m), m["n_words"]) == mark(m)) & (F.substring("words", place(m) + m["n_words"], F.lit(1)) != of("1", F.lit(1)))
    return runs.withColumn("words", words).select("row", F.explode(F.filter("matches", whole)).alias("match"))
