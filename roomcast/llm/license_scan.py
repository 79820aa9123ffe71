"""License notices in texts, by MinHash over overlapping windows.

A template is looked for in windows a little longer than itself.  Windows and templates
are retrieved by equal minima of hashed word shingles, one band for each hash function,
and confirmed by the share of the template's shingles that the window holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Bands of one hash each.  A window that holds 0.8 of a template's shingles shares at
#: least 0.36 of all shingles with it, and so meets it in some band with a chance of 1 - 0.64 ** 24 > 0.9999.
BANDS = 24

_GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"
_LIBRARY = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License"
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_SOURCE = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
_BSD_BINARY = "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
_BSD_NAMES = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
_CC = "This work is licensed under a Creative Commons {} International License"
_CC_SHORT = "This work is licensed under CC {}"
#: Parts of the Creative Commons licenses beside attribution, as in their short and full names.
_CC_TERMS = {
    "": "", "-SA": "-ShareAlike", "-ND": "-NoDerivatives", "-NC": "-NonCommercial",
    "-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": "-NonCommercial-NoDerivatives",
}
_GNU_NAMES = {
    "GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"), "AGPL-3.0": ("Affero ", "3"),
}
#: Licenses whose identifier makes a tag of at least five words.
_TAGGED = [
    "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "EPL-1.0", "EPL-2.0", "CC0-1.0",
    *_GNU_NAMES, *(f"CC-BY{short}-4.0" for short in _CC_TERMS),
]

#: The public wording of common notices, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("BSD-3-Clause", _BSD),
    ("CC-BY-4.0", _CC.format("Attribution 4.0")),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", _GNU.format("General Public License", 3)),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Distributed under the MIT License"),
    ("MIT", "Available under the MIT License"),
    ("MIT", "Licensed under the terms of the MIT License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", _GNU.format("General Public License", 2)),
    ("LGPL-2.1", _LIBRARY.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", 3)),
    ("LGPL-3.0", _LIBRARY.format("Lesser General Public License", 3)),
    ("AGPL-3.0", _GNU.format("Affero General Public License", 3)),
    ("BSD-2-Clause", f"{_BSD}: 1. {_BSD_SOURCE} 2. {_BSD_BINARY}"),
    ("BSD-2-Clause", f"{_BSD}: {_BSD_SOURCE} {_BSD_BINARY}"),
    ("BSD-3-Clause", f"{_BSD}: 1. {_BSD_SOURCE} 2. {_BSD_BINARY} 3. {_BSD_NAMES}"),
    ("BSD-3-Clause", f"{_BSD}: {_BSD_SOURCE} {_BSD_BINARY} {_BSD_NAMES}"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal"),
    ("CC-BY-SA-4.0", _CC.format("Attribution-ShareAlike 4.0")),
    ("CC-BY-NC-4.0", _CC.format("Attribution-NonCommercial 4.0")),
    ("CC-BY-4.0", _CC_SHORT.format("BY 4.0")),
    ("CC-BY-SA-4.0", _CC_SHORT.format("BY-SA 4.0")),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    *((f"CC-BY{short}-4.0", f"licensed under {article} Creative Commons Attribution{full} 4.0 International License")
      for short, full in _CC_TERMS.items() for article in ("a", "the")),
    *((f"CC-BY{short}-4.0", f"licensed under CC BY{short} 4.0") for short in _CC_TERMS),
    *((spdx, f"under the terms of the GNU {kind}General Public License version {version} as published by the Free Software Foundation")
      for spdx, (kind, version) in _GNU_NAMES.items()),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _TAGGED),
]


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words, without regard to case and punctuation."""
    words = F.transform(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+", -1), lambda w: w != ""), lambda w: F.xxhash64(w))
    # Kept as one value, so that a shingle looks its words up instead of splitting the text anew.
    return F.transform(F.array(words), lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(0))),
        lambda _, i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE_WORDS))),
    ))[0]


def signature(hashes: Column) -> Column:
    """The smallest hash in every band."""

    def lowest(band: int) -> Column:
        return F.array_min(F.transform(hashes, lambda x: F.xxhash64(F.lit(band), x)))

    return F.array(*map(lowest, range(BANDS)))


def license_templates(spark: SparkSession, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """The templates with their shingles and signatures."""
    table = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, license string, wording string")
    table = table.withColumn("run", shingles(F.col("wording"))).where("size(run) > 0").withColumn("wanted", F.array_distinct("run"))
    return table.withColumn("bands", signature(F.col("wanted")))


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Every license notice found: ``doc_id``, ``license``, ``first_word``, ``containment``.

    One row for each place in a document, with the number of the notice's first word, from
    0.  Where several templates match one place, the one with most shingles there counts: a
    long notice goes before the sentence that it shares with others.  ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored.  The templates are an argument of
    the call and small.

    * Null, empty and short texts hold no notice; templates of fewer than five words are not
      looked for, among them the SPDX tags of MIT, ISC and the Unlicense.
    * Repeated rows give one result; rows without ``doc_id`` give theirs without it.
    * An empty table gives an empty table.
    """
    known = license_templates(docs.sparkSession, templates)
    runs = [r["run"] for r in known.select("run").collect()]
    hashes = sorted({h for run in runs for h in run})
    if not hashes:
        return docs.sparkSession.createDataFrame([], "doc_id long, license string, first_word int, containment double")
    by_length = {n: sorted({h for run in runs if len(run) == n for h in run}) for n in sorted(set(map(len, runs)))}
    # The minimum of a window equals a template's only where the window holds that very
    # shingle, so windows without any shingle of any template need no signature.
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), shingles(F.col("text")).alias("all"))
    hits = F.filter(F.transform("all", lambda x, i: F.when(x.isin(hashes), F.struct(x.alias("hash"), i.alias("at")))), lambda i: i.isNotNull())

    def windows(length: int) -> Column:
        """Windows that hold any stretch of ``length`` shingles whole, where a hit lies in them."""
        step = max(1, length // 4)
        size = length + step
        own = F.filter("hits", lambda hit: hit["hash"].isin(by_length[length]))
        starts = F.array_distinct(F.flatten(F.transform(own, lambda hit: F.transform(
            F.sequence(F.greatest(F.ceil((hit["at"] - size + 1) / step), F.lit(0)).cast("int"), F.floor(hit["at"] / step).cast("int")),
            lambda k: k * step,
        ))))
        return F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice("all", s + 1, F.lit(size)).alias("held")))

    near = hashed.where(F.exists("all", lambda x: x.isin(hashes))).withColumn("hits", hits)
    cut = near.select("doc_id", "text_hash", F.explode(F.concat(*map(windows, by_length))).alias("w"))
    cut = cut.select("doc_id", "text_hash", "w.*")
    banded = cut.select("*", F.posexplode(signature(F.col("held"))).alias("band", "low"))
    offers = known.select("license", "run", "wanted", F.posexplode("bands").alias("band", "low"))
    # Each shingle of the template that the window holds says where the notice starts; the middle one is taken.
    begins = F.array_sort(F.filter(F.transform("held", lambda x, i: F.when(
        F.array_contains("run", x), F.col("start") + i + 1 - F.array_position("run", x))), lambda i: i.isNotNull()))
    shared = F.size(F.array_intersect("wanted", "held"))
    found = (
        banded.join(F.broadcast(offers), ["band", "low"]).withColumn("shared", shared)
        .where(F.col("shared") >= CONTAINMENT * F.size("wanted"))
        .select("doc_id", "text_hash", "license", "shared", F.size("wanted").alias("length"),
                F.greatest(F.get(begins, F.floor(F.size(begins) / 2).cast("int")), F.lit(0)).cast("int").alias("first_word"))
        .distinct()
    )
    # A match that starts before three quarters of an earlier one have passed stands in the same place.
    text = Window.partitionBy("doc_id", "text_hash")
    ordered = text.orderBy("first_word", "length", "license", "shared")
    reach = F.max(F.col("first_word") + F.ceil(F.col("length") * 0.75)).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    placed = found.withColumn("reach", reach).withColumn("place", F.count(F.when(F.col("first_word") >= F.col("reach"), 1)).over(
        ordered.rowsBetween(Window.unboundedPreceding, 0)))
    best = F.max(F.struct("shared", (-F.col("length")).alias("shorter"), (-F.col("first_word")).alias("earlier"), "license")).alias("best")
    return placed.groupBy("doc_id", "text_hash", "place").agg(best).select(
        "doc_id", "best.license", (-F.col("best.earlier")).alias("first_word"), (F.col("best.shared") / -F.col("best.shorter")).alias("containment")
    )


def run_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents below ``root``."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
