from __future__ import annotations

import random
import textwrap

from made_up_texts import ODD_TEXTS, sentence, table
from pyspark.sql import functions as F

from dealscope.llm import licences


def test_notices_among_ordinary_text(spark):
    rng = random.Random(13)
    planted = {
        1: "Licensed under the Apache License, Version 2.0", 2: "released under the MIT license.", 3: "All rights reserved.",
        4: "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    }
    rows: list[tuple] = [(i, "\n".join([sentence(rng, 30), planted.get(i, sentence(rng, 5)), sentence(rng, 30)])) for i in range(1, 120)]
    rows += [(200 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(1, "no notice"), (None, planted[2])]
    found = licences.licence_scan(table(spark, rows)).collect()
    assert len(found) == len(rows)
    named = {r.doc_id: r.licences for r in found if r.doc_id and r.licences}
    assert named == {1: ["apache"], 2: ["mit"], 3: ["proprietary"], 4: ["cc-by-sa"]}


def test_notices_wrapped_over_lines(spark):
    rng = random.Random(14)
    gpl, bsd = licences.NOTICES["gpl"][1], licences.NOTICES["bsd"][0]
    wrapped = {
        1: "\n".join(f" * {line}" for line in textwrap.wrap(gpl, 76)),
        2: "\n".join(f"# {line}" for line in textwrap.wrap(bsd, 72)),
        3: "\n".join(textwrap.wrap(gpl, 40)),
        4: "\n".join([*textwrap.wrap(bsd, 60), licences.NOTICES["mit"][0]]),
        5: "\n".join([licences.NOTICES["gpl"][2], *textwrap.wrap(gpl, 70)]),
    }
    rows = [(i, "\n".join([sentence(rng, 9), wrapped.get(i, sentence(rng, 5)), sentence(rng, 9)])) for i in range(1, 120)]
    found = {r.doc_id: (r.licences, r.n_notices) for r in licences.licence_scan(table(spark, rows)).collect() if r.licences}
    assert found == {1: (["gpl"], 1), 2: (["bsd"], 1), 3: (["gpl"], 1), 4: (["bsd", "mit"], 2), 5: (["gpl"], 2)}


def test_terms_of_a_licence_are_not_overlooked(spark):
    rng = random.Random(16)
    commons = "This work is licensed under a Creative Commons Attribution-{} 4.0 International License."
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation"
    texts = {
        1: (commons.format("NoDerivatives"), ["cc-by-nd"]), 2: (commons.format("NonCommercial-ShareAlike"), ["cc-by-nc-sa"]),
        3: (gnu.format("Lesser"), ["lgpl"]), 4: (gnu.format("Affero"), ["agpl"]), 5: (gnu.replace("{} ", ""), ["gpl"]),
        6: ("The club licensed the song for use in the film about the harbour.", []), 7: ("SPDX-License-Identifier: MIT", ["mit"]),
        8: ("// SPDX-License-Identifier: GPL-2.0-only", ["gpl"]), 9: ("\n".join(textwrap.wrap(gnu.format("Lesser"), 70)), ["lgpl"]),
        10: ("SPDX-License-Identifier: LicenseRef-Own", ["unknown"]),
    }
    rows = [(i, "\n".join([sentence(rng, 30), texts.get(i, (sentence(rng, 5),))[0], sentence(rng, 30)])) for i in range(1, 120)]
    found = {r.doc_id: r.licences for r in licences.licence_scan(table(spark, rows)).collect()}
    assert {i: found[i] for i in texts} == {i: want for i, (_, want) in texts.items()}
    assert not any(found[i] for i in range(11, 120))


def test_every_notice_speaks_of_licences(spark):
    assert licences.notices(spark).where(~licences._speaks_of_licences(F.col("paragraph"))).count() == 0


def test_a_notice_that_many_documents_carry(spark):
    rng = random.Random(15)
    common = "Released under the GPL version 2 or later."
    rows = [(i, "\n".join([sentence(rng, 30), common if i % 3 == 0 else sentence(rng, 5)])) for i in range(1, 600)]
    rows.append((600, "distributed under the terms of the MIT license."))
    found = {r.doc_id: r.licences for r in licences.licence_scan(table(spark, rows)).collect() if r.licences}
    assert found == {i: ["gpl"] for i in range(3, 600, 3)} | {600: ["mit"]}


def test_table_without_paragraphs(spark):
    assert licences.licence_scan(table(spark, [])).count() == 0
    assert [r.licences for r in licences.licence_scan(table(spark, [None, ""])).collect()] == [[], []]
