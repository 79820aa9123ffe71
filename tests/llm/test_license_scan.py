"""License notices against exact containment over every window."""

from __future__ import annotations

import random

from roomcast.llm.license_scan import TEMPLATES, scan_licenses


def test_finds_notices_wherever_they_stand(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    rows, expected = [], set()
    for i in range(200):
        before, after = (" ".join(rng.choices(words, k=rng.randint(0, 90))) for _ in range(2))
        if i % 4:
            spdx, notice = TEMPLATES[i % len(TEMPLATES)]
            expected.add((i, spdx))
            rows.append((i, f"{before}\n{notice.upper() if i % 3 else notice}. {after}"))
        else:
            rows.append((i, f"{before} the license of this work is free {after}"))
    notice = TEMPLATES[6][1].replace("redistribute", "share")  # loses 5 of 32 shingles
    rows += [(300, notice), (301, None), (302, ""), (303, "MIT License"), (None, TEMPLATES[7][1]), (304, "x " * 30_000 + TEMPLATES[4][1])]
    expected |= {(300, "GPL-3.0"), (None, "MIT"), (304, "CC-BY-NC-4.0")}
    df = spark.createDataFrame([(*r, "x") for r in [*rows, rows[1]]], "doc_id long, text string, license string")
    found = scan_licenses(df).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == expected
    assert all(r["containment"] == 1 for r in found if r["doc_id"] != 300)
    assert {r["first_word"] for r in found if r["doc_id"] == 304} <= {29_999, 30_000}


def test_empty_tables(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert scan_licenses(df).count() == scan_licenses(df, []).count() == 0


def test_every_place_of_a_repeated_notice(spark):
    gpl, mit = TEMPLATES[6][1], TEMPLATES[8][1]
    text = f"{gpl} {gpl} between {mit} " + "x " * 500 + gpl
    found = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    words = len(gpl.replace("/", " ").split())
    places = sorted((r["first_word"], r["license"]) for r in found)
    assert [spdx for _, spdx in places] == ["GPL-3.0", "GPL-3.0", "MIT", "GPL-3.0"]
    assert [at for at, _ in places[:3]] == [0, words, 2 * words + 1]


def test_standard_notices(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published "
           "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = next(t for spdx, t in TEMPLATES if spdx == "BSD-2-Clause")
    cases = [
        ("GPL-2.0", gnu.format("General Public License", 2)), ("GPL-3.0", gnu.format("General Public License", 3)),
        ("LGPL-3.0", gnu.format("Lesser General Public License", 3)), ("AGPL-3.0", gnu.format("Affero General Public License", 3)),
        ("MIT", "This project is licensed under the MIT License."), ("BSD-2-Clause", bsd.replace("the following disclaimer", "this disclaimer", 1)),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ]
    rows = [(i, f"some words before {notice} and after") for i, (_, notice) in enumerate(cases)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(i, spdx) for i, (spdx, _) in enumerate(cases)]


def test_notices_as_projects_write_them(spark):
    cases = [
        ("Apache-2.0", "The ASF licenses this file to You under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
        ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0"),
        ("GPL-2.0", "# SPDX-License-Identifier: GPL-2.0-or-later"),
        ("BSD-3-Clause", "/* SPDX-License-Identifier: BSD-3-Clause */"),
        ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
        ("GPL-3.0", "GCC is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 3, or (at your option) any later version."),
        ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
        ("CC-BY-4.0", "Except where otherwise noted, content on this site is licensed under a Creative Commons Attribution 4.0 International license."),
        ("CC-BY-4.0", "The text is licensed under the Creative Commons Attribution 4.0 International License."),
        ("CC-BY-NC-SA-4.0", "These slides are licensed under CC BY-NC-SA 4.0."),
        ("CC-BY-NC-ND-4.0", "This article is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License, which permits"),
        ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"),
        ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
        ("MIT", "This project is licensed under the terms of the MIT license."),
        ("MIT", "Code released under the MIT License."),
        ("CC0-1.0", "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and related or neighboring rights to this work."),
    ]
    found = scan_licenses(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(i, spdx) for i, (spdx, _) in enumerate(cases)}
