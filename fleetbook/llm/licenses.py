"""Licences of files, from their own notices or the nearest licence file above them.

Every line of a file, every run of lines that a wrapped notice may fill, and
the whole text of a licence file are compared with known notices by the cosine
of sparse TF-IDF vectors. A file without a notice
of its own inherits the licence of the nearest directory that has one, found
by joining the ancestors of its path.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbook.session import fresh_folder

def _gnu(work: str, mark: str, name: str, version: str) -> str:
    """The usual header of the GNU licences; only a few words differ between them."""
    return (f"This {work} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU "
            f"{name}General Public License as published by the Free Software Foundation{',' if mark == ':' else mark} "
            f"either version {version} of the License, or (at your option) any later version.")


# Licences that files name by their SPDX identifier alone; the older forms of the GNU ones follow.
SPDX = ("0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0",
        "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later",
        "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only",
        "LGPL-3.0-or-later", "MIT", "MPL-2.0", "Unlicense", "Zlib")
_OLD = {"-only": "", "-or-later": "+"}

# Usual notices, by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
                   "except in compliance with the License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met:"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-or-later", _gnu("program", ";", "", "2")),
    ("GPL-3.0-or-later", _gnu("program", ":", "", "3")),
    ("LGPL-2.1-or-later", _gnu("library", ";", "Lesser ", "2.1")),
    ("LGPL-3.0-or-later", _gnu("program", ":", "Lesser ", "3")),
    ("LGPL-3.0-or-later", _gnu("library", ":", "Lesser ", "3")),
    ("AGPL-3.0-or-later", _gnu("program", ":", "Affero ", "3")),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("NONE", "All rights reserved."),
    *((i, f"SPDX-License-Identifier: {i}") for i in SPDX),
    *((i, f"SPDX-License-Identifier: {i.removesuffix(end)}{old}")
      for i in SPDX for end, old in _OLD.items() if i.endswith(end)),
)
# The BSD licences begin alike. A text with the second condition, but without the third, is the shorter one.
# White space and comment marks may stand between the words.
_SECOND, _THIRD = (words.replace(" ", r"[\s/*#;%!-]+")
                   for words in ("redistributions in binary form", "endorse or promote"))
LEAST_COSINE = 0.7
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|copyright|notice)([._-].*)?$"
# Words that ordinary text is full of; they weigh a tenth.
COMMON = frozenset("a all and any are as at by can for following from in is it may not of on or that the this to "
                   "under use version with without work you".split())
# Other words that are no sign of a notice by themselves, though they count in full.
ORDINARY = frozenset("2 3 above appear code copies either fee file files form forms free general later library option "
                     "person program public purpose software source terms your".split())
# Marks that begin or end a line of a comment.
_MARKS = r"^[\s/*#;%!<>\"'-]+|[\s/*#<>-]+$"
# A wrapped notice has at least about this many characters in each line but the last.
_WRAPPED = 30
_TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*\+?"


def _vectors(notices: tuple[tuple[str, str], ...]) -> tuple[dict[str, float], list[dict[str, float]]]:
    """Inverse document frequencies of the notices' terms, and each notice's unit vector."""
    counts = [Counter(re.findall(_TERM, text.lower())) for _, text in notices]
    frequency = Counter(t for c in counts for t in c)
    idf = {t: math.log((1 + len(notices)) / n) * (0.1 if t in COMMON else 1) for t, n in frequency.items()}
    vectors = []
    for c in counts:
        v = {t: n * idf[t] for t, n in c.items()}
        length = math.sqrt(sum(x * x for x in v.values()))
        vectors.append({t: x / length for t, x in v.items()})
    return idf, vectors


def _telling(vectors: list[dict[str, float]]) -> set[str]:
    """Terms of which a text must have at least one to reach ``LEAST_COSINE``.

    Of each notice terms are left out, common words first, then numbers, other
    ordinary words and the lightest of the rest, as long as those left out could
    not reach it by themselves.
    """
    telling = set()
    for v in vectors:
        left = 0.0
        for term, x in sorted(v.items(), key=lambda i: (
                i[0] not in COMMON, not i[0].isdigit(), i[0] not in ORDINARY, i[1], i[0])):
            left += x * x
            if left >= LEAST_COSINE ** 2:
                telling.add(term)
    return telling


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _wrapped(lines: Column, telling: str, longest: int) -> Column:
    """Runs of two or more ``lines`` that have a telling term and are no longer than a notice may be.

    ``longest`` is the length of the longest notice. Lines without words end a run.
    """
    most = longest // _WRAPPED + 2
    # Only lines near a telling term can be part of a notice.
    places = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.get(lines, i).rlike(telling))
    starts = F.array_distinct(F.flatten(F.transform(places, lambda i: F.sequence(
        F.greatest(i - (most - 1), F.lit(0)), i))))

    def runs(start: Column) -> Column:
        part = F.transform(F.slice(lines, start + 1, most), lambda line: F.regexp_replace(line, _MARKS, ""))
        return _once(part, lambda part: F.transform(F.sequence(F.lit(2), F.greatest(F.size(part), F.lit(2))),
                                                    lambda n: F.array_join(F.slice(part, 1, n), "\n")))

    return F.filter(F.flatten(F.transform(starts, runs)), lambda run: ~F.contains(run, F.lit("\n\n"))
                    & (F.length(run) <= 2 * longest) & run.rlike(telling))


def _parent(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """The licence of every row of ``files (path, text)``.

    Returns path, ``license`` (NULL if none is known), ``found`` (``notice``,
    ``directory`` or NULL), ``cosine`` of the notice that decided and
    ``directory`` where it was inherited from. Of several notices the closest
    counts, then the first by identifier; of several licence files in a
    directory likewise. Paths are divided by ``/``.

    NULL and empty texts have no notice; a NULL path inherits nothing. Repeated
    rows get a row each; rows of one path with different texts share the
    licence of the closest notice. Other columns are ignored.
    """
    spark = files.sparkSession
    idf, vectors = _vectors(notices)
    unknown = math.log(1 + len(notices))
    # A few entries per notice, whatever the size of the corpus.
    terms = F.broadcast(spark.createDataFrame(
        [(t, idf[t], notices[k][0], k, x) for k, v in enumerate(vectors) for t, x in v.items()],
        "term string, idf double, license string, notice int, weight double"))
    name = F.regexp_extract("path", r"[^/]*$", 0)
    whole = F.coalesce(name.rlike(LICENSE_FILE), F.lit(False))
    telling = rf"(?<![a-z0-9])({'|'.join(map(re.escape, sorted(_telling(vectors))))})(?![a-z0-9])"
    texts = F.split(F.lower("text"), "\n")
    units = F.when(whole, F.array_append(texts, F.lower("text"))).otherwise(texts)
    longest = max((len(text) for _, text in notices), default=0)
    wrapped = _once(texts, lambda lines: _wrapped(lines, telling, longest))
    shorter = F.lower("text").rlike(_SECOND) & ~F.lower("text").rlike(_THIRD)
    folder = fresh_folder(spark, "notices")
    # Most texts have no telling term at all.
    files.where(F.col("path").isNotNull() & F.lower("text").rlike(telling)).select(
        "path", shorter.alias("shorter"),
        F.explode(F.concat(F.filter(units, lambda u: u.rlike(telling)), wrapped)).alias("unit")).write.parquet(folder)
    lines = spark.read.parquet(folder)  # few lines, used several times
    # Equal lines need one comparison, and a line that a third of the files have is one group.
    counted = lines.select("unit").distinct().select("unit", F.explode(F.regexp_extract_all(
        "unit", F.lit(f"({_TERM})"), 1)).alias("term")).groupBy("unit", "term").agg(F.count(F.lit(1)).alias("n"))
    own_idf = F.broadcast(spark.createDataFrame(list(idf.items()), "term string, idf double"))
    lengths = counted.join(own_idf, "term", "left").groupBy("unit").agg(
        F.sqrt(F.sum(F.pow(F.col("n") * F.coalesce("idf", F.lit(unknown)), 2))).alias("length"))
    products = counted.join(terms, "term").groupBy("unit", "notice", "license").agg(
        F.sum(F.col("n") * F.col("idf") * F.col("weight")).alias("product"))
    closest = (products.join(lengths, "unit")
               .withColumn("cosine", F.round(F.col("product") / F.col("length"), 6))
               .where(F.col("cosine") >= LEAST_COSINE)
               .groupBy("unit").agg(F.min(F.struct((-F.col("cosine")).alias("order"), "license")).alias("best")))
    named = F.when(F.col("shorter") & (F.col("best.license") == "BSD-3-Clause"), "BSD-2-Clause").otherwise(
        F.col("best.license"))
    own = lines.join(closest, "unit").groupBy("path").agg(
        F.min(F.struct("best.order", named.alias("license"))).alias("best")).select(
        "path", F.col("best.license").alias("own"), (-F.col("best.order")).alias("own_cosine"))

    granted = own.where(name.rlike(LICENSE_FILE)).groupBy(_parent(F.col("path")).alias("directory")).agg(
        F.min(F.struct((-F.col("own_cosine")).alias("order"), F.col("own").alias("license"))).alias("grant"))
    parts = F.split("parent", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    parents = files.where(F.col("path").isNotNull()).select(_parent(F.col("path")).alias("parent")).distinct()
    nearest = (parents.select("parent", F.posexplode(F.array_distinct(above)).alias("depth", "directory"))
               .join(granted, "directory").groupBy("parent")
               .agg(F.max_by(F.struct("directory", "grant"), "depth").alias("near")))
    return (files.select("path", _parent(F.col("path")).alias("parent"))
            .join(own, "path", "left").join(nearest, "parent", "left")
            .select("path", F.coalesce("own", "near.grant.license").alias("license"),
                    F.when(F.col("own").isNotNull(), "notice")
                    .when(F.col("near").isNotNull(), "directory").alias("found"),
                    F.coalesce("own_cosine", -F.col("near.grant.order")).alias("cosine"),
                    F.when(F.col("own").isNull(), F.col("near.directory")).alias("directory")))
