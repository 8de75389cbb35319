"""Finds licence notices in documents, paragraph by paragraph, and names the licence family.

A paragraph is a line of a text, or a notice wrapped over adjacent lines. A multinomial logistic regression over
hashed single words and word pairs is trained here, on the notices below and their beginnings and ends as examples of
each family, and on a bounded sample of corpus lines that are no notices as examples of no licence. A prediction counts
only above a probability that few ordinary lines of the whole corpus reach, and is then compared with the notices of
its family: if it holds most word pairs of one, with the names in it, and no further terms such as "noncommercial", the
family is confirmed; otherwise the line is reported as an unknown licence. Adjacent lines are joined where together they
hold most word pairs of a notice; what they confirm replaces what their lines say alone.

Every notice has a part such as "license" or "permission". Only texts with one of these are searched for wrapped notices.

All steps are DataFrame operations and Spark's own models, in place on the document scan; only
paragraphs that look like a notice are shuffled.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Usual notices of each licence family.
NOTICES = {
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Released under the AGPL version 3 or later.",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the BSD 3-Clause License.",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "cc-by-nc-nd": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-NC-ND 4.0.",
    ],
    "cc-by-nc-sa": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
    ],
    "cc-by-nd": [
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
    ],
    "cc-by-sa": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Released under the GPL version 2 or later.",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "Released under the LGPL version 2.1 or later.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "This software is distributed under the terms of the MIT license.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "proprietary": [
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Copyright by the author, all rights reserved.",
    ],
    "public-domain": [
        "This work has been dedicated to the public domain.",
        "To the extent possible under law, the author has waived all copyright under CC0 1.0 Universal.",
    ],
}
#: How the SPDX licence list begins the identifiers of each family.
IDENTIFIERS = {
    "agpl": ["AGPL-3.0"], "apache": ["Apache-2.0"], "bsd": ["BSD-2-Clause", "BSD-3-Clause"], "cc-by": ["CC-BY-4.0"],
    "cc-by-nc": ["CC-BY-NC-4.0"], "cc-by-nc-nd": ["CC-BY-NC-ND-4.0"], "cc-by-nc-sa": ["CC-BY-NC-SA-4.0"],
    "cc-by-nd": ["CC-BY-ND-4.0"], "cc-by-sa": ["CC-BY-SA-4.0"], "gpl": ["GPL-2.0", "GPL-3.0"], "lgpl": ["LGPL-2.1", "LGPL-3.0"],
    "mit": ["MIT"], "mpl": ["MPL-2.0"], "public-domain": ["CC0-1.0"],
}
for _family, _identifiers in IDENTIFIERS.items():
    NOTICES[_family] += [f"SPDX-License-Identifier: {identifier}" for identifier in _identifiers]
#: Terms that make a licence another one than its notice without them.
TERMS = ["affero", "agpl", "lesser", "lgpl", "nc", "nd", "noderivatives", "noderivs", "noncommercial", "sa", "sharealike"]
#: Names without which a notice doesn't name its family.
NAMES = [*TERMS, "apache", "attribution", "bsd", "cc", "cc0", "gnu", "gpl", "mit", "mozilla", "mpl"]
#: Made-up sentences that use the words of notices but are none.
NO_NOTICES = [
    "The band licensed two songs for an advertisement.", "She lost her driving licence for six months.",
    "The restaurant applied for a licence to sell wine.", "He asked for permission to leave the room.",
    "The studio licensed the characters for use in a game.", "Lawyers argued about copyright for years.",
    "A licensed guide led the group.", "The company licensed its technology to rivals.",
]
NO_LICENCE = "none"
UNKNOWN = "unknown"
FEATURES = 1 << 13
#: Corpus documents whose paragraphs serve as examples of no licence.
SAMPLE_DOCUMENTS = 400
#: The sample is small, and each step of the training reads all of it.
TRAINING_TASKS = 8
#: Share of the corpus's ordinary paragraphs that may pass as a notice.
FALSE_ALARMS = 0.001
#: A notice is at least this probable.
LEAST_PROBABILITY = 0.5
#: Probabilities are counted in so many steps.
BINS = 10_000
#: Share of a notice's word pairs that a paragraph must hold to be confirmed.
LEAST_COVER = 0.6
_WORDS = r"[\p{L}\p{N}]"
_LICENCE_PARTS = ["licence", "license", "copyright", "rights reserved", "public domain", "permission", "redistribut"]
_LICENCE_WORDS = f"(?i){'|'.join(_LICENCE_PARTS)}"


def _terms(text: Column) -> Column:
    """Lower-case words and numbers, in order."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _pairs(words: Column) -> Column:
    """Adjacent words, joined; a single word stands alone."""
    rest = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    joined = F.zip_with(F.slice(words, 1, F.size(rest)), rest, lambda a, b: F.concat_ws(" ", a, b))
    return F.when(F.size(words) > 1, joined).otherwise(words)


def _with_terms(paragraphs: DataFrame) -> DataFrame:
    # A filter on what is computed from generated words can't move below them, where it would split the text again at each use.
    return (
        paragraphs.withColumn("words", F.explode(F.array(_terms(F.col("paragraph")))))
        .withColumn("pairs", _pairs(F.col("words")))
        .withColumn("terms", F.concat("words", "pairs"))
    )


def notices(spark: SparkSession) -> DataFrame:
    """(family, paragraph) of the known notices."""
    return spark.createDataFrame([(f, t) for f, texts in NOTICES.items() for t in texts], "family string, paragraph string")


def _paragraphs(documents: DataFrame) -> DataFrame:
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("position", "paragraph"))
    return lines.where(F.col("paragraph").rlike(_WORDS))


def _words_of(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _known_pairs() -> dict[str, list[list[str]]]:
    """The distinct word pairs of each family's notices."""
    found: dict[str, list[list[str]]] = {}
    for family, texts in NOTICES.items():
        for words in map(_words_of, texts):
            found.setdefault(family, []).append(sorted({f"{a} {b}" for a, b in zip(words, words[1:])}))
    return found


def _names_fit(words: Column, family: str) -> Column:
    """Whether all names of one of the family's notices occur among the words, and no terms that it lacks."""
    fits = F.lit(False)
    for names in sorted({tuple(sorted(set(_words_of(text)) & set(NAMES))) for text in NOTICES[family]}):
        foreign = [term for term in TERMS if term not in names]
        fits = fits | ((F.size(F.array_intersect(words, F.lit([*names, ""]))) == len(names)) & ~F.arrays_overlap(words, F.lit(foreign)))
    return fits


def _known_part(pairs: Column, known: list[list[str]]) -> Column:
    """Those of the word pairs that occur in the known notices."""
    return F.array_intersect(pairs, F.lit(sorted({pair for notice in known for pair in notice})))


def _likeness(pairs: Column, known: list[list[str]]) -> Column:
    """Whether the word pairs hold most of a known notice, and how many pairs they share with it."""

    def best(hits: Column) -> Column:
        shared = [(F.size(F.array_intersect(hits, F.lit(notice))), len(notice)) for notice in known]
        each = [F.struct((n >= LEAST_COVER * size).alias("confirmed"), n.alias("shared")) for n, size in shared]
        return F.array_max(F.array(*each))

    # As an array's only element, the pairs are computed once for all notices.
    return F.get(F.transform(F.array(_known_part(pairs, known)), best), F.lit(0))


def _is_notice(pairs: Column) -> Column:
    """Whether word pairs hold most of any known notice."""
    return _likeness(pairs, [k for known in _known_pairs().values() for k in known])["confirmed"]


def _needs_all_lines(lines: Column) -> Column:
    """Whether lines hold most of a known notice, and less of it without the first or without the last."""
    known = [k for notices_of_family in _known_pairs().values() for k in notices_of_family]
    parts = [lines, F.slice(lines, 2, F.size(lines) - 1), F.slice(lines, 1, F.size(lines) - 1)]
    hits = F.array(*[_known_part(_pairs(_terms(F.array_join(part, " "))), known) for part in parts])

    def needed(found: Column) -> Column:
        held = F.lit(False)
        for notice in known:
            whole, *shorter = [F.size(F.array_intersect(F.get(found, F.lit(i)), F.lit(notice))) for i in range(3)]
            held = held | ((whole >= LEAST_COVER * len(notice)) & (whole > F.greatest(*shorter)))
        return held

    return F.exists(F.array(hits), needed)


def train(documents: DataFrame) -> tuple[PipelineModel, list[str]]:
    """The model, and its families by index."""
    families = [NO_LICENCE, *NOTICES]
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    known = notices(documents.sparkSession).withColumn("words", F.split("paragraph", " "))
    size = F.size("words")
    half = F.ceil(size / 2).cast("int")
    parts = F.array(F.col("words"), F.slice("words", 1, half), F.slice("words", half, size))
    examples = known.select("family", F.explode(parts).alias("part"), F.lit(30.0).alias("weight")).select(
        "family", F.array_join("part", " ").alias("paragraph"), "weight"
    )
    ids = documents.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    drawn = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"])
    plain = _with_terms(_paragraphs(drawn).where(~F.col("paragraph").rlike(_LICENCE_WORDS)))
    ordinary = plain.where(~_is_notice(F.col("pairs"))).select(F.lit(NO_LICENCE).alias("family"), "paragraph", F.lit(1.0).alias("weight"))
    # Without terms in common with any notice, a paragraph should not look like one.
    blank = documents.sparkSession.createDataFrame([(NO_LICENCE, "", 3000.0)], "family string, paragraph string, weight double")
    said = documents.sparkSession.createDataFrame([(NO_LICENCE, t, 30.0) for t in NO_NOTICES], blank.schema)
    rows = examples.unionByName(ordinary).unionByName(blank).unionByName(said)
    training = _with_terms(rows).withColumn("label", number).select("terms", "label", "weight").checkpoint().coalesce(TRAINING_TASKS)
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(family="multinomial", regParam=0.002, weightCol="weight", maxIter=60)
    return PipelineModel([hashing, regression.fit(hashing.transform(training))]), families


def _predicted(model: PipelineModel, paragraphs: DataFrame) -> DataFrame:
    """Adds the probability that a paragraph is any notice, and the likeliest family's index."""
    scored = model.transform(_with_terms(paragraphs)).withColumn("chances", vector_to_array("probability"))
    only = F.slice("chances", 2, len(NOTICES))
    return scored.withColumn("licensed", 1 - F.get("chances", F.lit(0))).withColumn(
        "likeliest", F.array_position(only, F.array_max(only)).cast("int")
    )


def _named(scored: DataFrame, families: list[str]) -> DataFrame:
    """Adds the likeliest family as guess, and how like its notices a paragraph is."""
    guess = F.get(F.array(*map(F.lit, families)), "likeliest")


    def of(family: str, known: list[list[str]]) -> Column:
        alike = _likeness(F.col("pairs"), known)
        return F.struct((alike["confirmed"] & _names_fit(F.col("words"), family)).alias("confirmed"), alike["shared"].alias("shared"))

    likeness = F.coalesce(*[F.when(guess == family, of(family, known)) for family, known in _known_pairs().items()])
    return scored.withColumn("guess", guess).withColumn("likeness", likeness)


def least_probability(documents: DataFrame, likely: DataFrame) -> float:
    """The probability that at most a share FALSE_ALARMS of all ordinary paragraphs exceeds.

    ``likely`` has all paragraphs from LEAST_PROBABILITY on: licensed, and whether they are ordinary.
    """
    lines = F.size(F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORDS)))
    paragraphs = documents.where("text is not null").agg(F.sum(lines)).first()[0] or 0
    step = F.floor(F.col("licensed") * BINS).alias("step")
    counts = likely.groupBy(step).agg(F.count_if("ordinary").alias("ordinary"), F.count_if(~F.col("ordinary")).alias("other")).collect()
    allowed = FALSE_ALARMS * (paragraphs - sum(r.other for r in counts))
    above = 0
    for row in sorted(counts, key=lambda r: -r.step):
        above += row.ordinary
        if above > allowed:
            return max(LEAST_PROBABILITY, row.step / BINS)
    return LEAST_PROBABILITY


def _speaks_of_licences(text: Column) -> Column:
    """Whether a text has a part that every notice has one of; cheaper than to split all texts into words."""
    low = F.lower(text)
    return reduce(Column.__or__, [F.contains(low, F.lit(part)) for part in [*_LICENCE_PARTS, "gpl"]])


def wrapped_paragraphs(documents: DataFrame) -> DataFrame:
    """(doc_id, position, last, paragraph and its terms) of adjacent lines that only together hold most of a notice."""
    longest = max(len(re.findall(r"[^\W_]+", text)) for texts in NOTICES.values() for text in texts)
    speaking = documents.where(_speaks_of_licences(F.col("text")))
    whole = speaking.where(_is_notice(_pairs(_terms(F.col("text")))))
    lines = whole.select("doc_id", F.split("text", "\n").alias("lines")).withColumn(
        "sizes", F.transform("lines", lambda line: F.size(_terms(line)))
    )

    def reach(start: Column) -> Column:
        """How many further lines a notice that begins on a line can reach: those between are shorter than the notice."""
        none = F.struct(F.lit(0).alias("lines"), F.when(F.get("sizes", start) > 0, 0).otherwise(longest).alias("words"))
        return F.aggregate(
            F.slice("sizes", start + 2, F.lit(longest)),
            none,
            lambda so_far, n: F.when(
                (n > 0) & (so_far["words"] < longest),
                F.struct((so_far["lines"] + 1).alias("lines"), (so_far["words"] + n).alias("words")),
            ).otherwise(F.struct(so_far["lines"].alias("lines"), F.lit(longest).alias("words"))),
        )["lines"]

    near = F.transform(
        F.sequence(F.lit(0), F.size("lines") - 1),
        lambda start: F.struct(start.alias("position"), F.slice("lines", start + 1, reach(start) + 1).alias("near")),
    )
    starts = lines.select("doc_id", F.inline(near)).where(F.size("near") > 1)
    runs = starts.select("doc_id", "position", "near", F.explode(F.sequence(F.lit(2), F.size("near"))).alias("n")).select(
        "doc_id", "position", (F.col("position") + F.col("n") - 1).alias("last"), F.slice("near", F.lit(1), F.col("n")).alias("run")
    )
    runs = runs.where(_speaks_of_licences(F.array_join("run", " ")))
    joined = runs.where(_needs_all_lines(F.col("run"))).select("doc_id", "position", "last", F.array_join("run", " ").alias("paragraph"))
    return _with_terms(joined)


def licence_paragraphs(documents: DataFrame) -> DataFrame:
    """(doc_id, position, last, family, probability) of licence notices, from line position to last; family may be unknown."""
    model, families = train(documents)
    ordinary = ~F.col("paragraph").rlike(_LICENCE_WORDS) & ~_is_notice(F.col("pairs"))
    # The comparison with notices is too much code to be compiled together with the pass over all texts.
    scored = _predicted(model, _paragraphs(documents)).where(F.col("licensed") >= LEAST_PROBABILITY).select(
        "doc_id", "position", "paragraph", "words", "pairs", "licensed", "likeliest"
    ).checkpoint()
    likely = _named(scored, families).select(
        "doc_id", "position", F.col("position").alias("last"), "guess", "licensed", "likeness", ordinary.alias("ordinary")
    ).checkpoint()
    least = least_probability(documents, likely)
    wrapped = _named(_predicted(model, wrapped_paragraphs(documents)), families).where("likeness.confirmed")
    # An ordinary paragraph that happens to be likely names no licence, not even an unknown one.
    found = likely.where("likeness.confirmed or not ordinary").drop("ordinary").unionByName(wrapped.select("doc_id", "position", "last", "guess", "licensed", "likeness"))
    family = F.when(F.col("likeness.confirmed"), F.col("guess")).otherwise(F.lit(UNKNOWN))
    found = found.where(F.col("licensed") >= least).groupBy("doc_id", "position", "last", family.alias("family")).agg(
        F.max("likeness.shared").alias("shared"), F.max("licensed").alias("probability")
    )
    # Each line belongs to the notice with most word pairs in the fewest lines; a notice stays if all its lines are its own.
    each = found.withColumn("line", F.explode(F.sequence("position", "last")))
    order = (F.desc("shared"), F.col("last") - F.col("position"), "position")
    own = F.row_number().over(Window.partitionBy("doc_id", "line", "family").orderBy(*order)) == 1
    covered = F.max(F.col("last") > F.col("position")).over(Window.partitionBy("doc_id", "line"))
    kept = each.withColumn("own", own).withColumn("covered", covered).where(~((F.col("family") == UNKNOWN) & F.col("covered")))
    return kept.groupBy("doc_id", "position", "last", "family").agg(
        F.bool_and("own").alias("own"), F.max("probability").alias("probability")
    ).where("own").drop("own")


def licence_scan(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, the sorted licence families found, and the number of notices.

    Documents without a notice, and null or empty texts, have an empty list. Rows that repeat a doc_id
    share their findings. Rows without a doc_id have none.
    """
    found = licence_paragraphs(documents).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("family")).alias("found"), F.count(F.lit(1)).alias("n")
    )
    none = F.array().cast("array<string>")
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("found", none).alias("licences"), F.coalesce("n", F.lit(0)).alias("n_notices")
    )
