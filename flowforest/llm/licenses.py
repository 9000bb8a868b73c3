"""Licence scan: runs of words anywhere in a text, compared with licence templates by word bigrams.

Everything is native Spark. Texts and templates are normalised to lower-case
words, and likeness is the Dice coefficient of their sets of word bigrams. A run
that matches a template best begins and ends with a bigram of it, so only such
runs are compared, of all sizes that can reach the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowforest.llm.corpus import read_documents

LEAST_DICE = 0.8

#: Public licence notices, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]


def normal_words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def bigrams(words: Column) -> Column:
    """Pairs of neighbouring words."""
    before = F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(before, F.slice(words, 2, 1_000_000_000), lambda a, b: F.concat(a, F.lit(" "), b))


def telling_words(template: list[str], least_dice: float) -> set[str]:
    """Words of which any passage that matches the template has at least one.

    A match shares at least d / (2 - d) of the template's bigrams, so words that
    take part in more than the rest of them can't all be missing. Long words go
    first, as they are rare elsewhere.
    """
    pairs = set(zip(template, template[1:], strict=False))
    spare, chosen = len(pairs) * (1 - least_dice / (2 - least_dice)), set()
    for word in sorted(set(template), key=lambda w: (-len(w), w)):
        chosen.add(word)
        if sum(1 for pair in pairs if chosen & set(pair)) > spare + 1e-9:
            break
    return chosen


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def matching_runs(own: Column, template: Column, least_dice: float) -> Column:
    """The best run from each place where one can match: ``dice``, ``start`` and ``size``, in bigrams of ``own``."""
    wanted, least, most = template["wanted"], template["least"], template["most"]
    places = F.transform(own, lambda pair, at: F.struct(at.alias("at"), F.array_position(wanted, pair).alias("pair")))

    def from_place(hits: Column, first: Column, number: Column) -> Column:
        near = F.filter(F.slice(hits, number + 1, most), lambda hit: hit["at"] < first["at"] + most)

        def best(near: Column) -> Column:
            def run(count: Column) -> Column:
                size = near[count - 1]["at"] - first["at"] + 1
                common = F.size(F.array_distinct(F.slice(near["pair"], F.lit(1), count)))
                return F.struct((2 * common / (size + F.size(wanted))).alias("dice"), first["at"].alias("start"), size.alias("size"))

            enough = F.size(F.array_distinct(near["pair"])) >= least
            return F.when(enough, F.array_max(F.transform(F.sequence(least, F.size(near)), run)))

        return _bound(near, best)

    runs = _bound(F.filter(places, lambda hit: hit["pair"] > 0), lambda hits: F.transform(hits, lambda first, number: from_place(hits, first, number)))
    return F.filter(runs, lambda run: run["dice"] >= least_dice)


def scan_licenses(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    least_dice: float = LEAST_DICE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row and licence found in it: id, ``license``, ``passage`` (the best match as it stands) and ``dice``.

    Passages are runs of words, whatever stands around them or between their
    words. Sizes count every bigram, the common part each distinct one once. A
    passage does not count where one of another licence that shares words with it
    matches better; equal values go to the first licence by name. Null, empty and
    one-word texts match nothing; repeated rows give one result; other columns
    are ignored.
    """
    known = docs.sparkSession.createDataFrame(templates, "license string, template string")
    known = known.select("license", normal_words(F.col("template")).alias("words")).where(F.size("words") > 1).collect()
    telling = sorted(set().union(*(telling_words(r["words"], least_dice) for r in known)))
    # A match has at least d / (2 - d) of the template's bigrams, and at most (2 - d) / d times as many.
    ratio = (2 - least_dice) / least_dice
    listed, pairs = [], set()
    for r in known:
        wanted = [f"{a} {b}" for a, b in zip(r["words"], r["words"][1:], strict=False)]
        pairs.update(wanted)
        least, most = math.ceil(len(wanted) / ratio - 1e-9), math.floor(len(wanted) * ratio + 1e-9)
        fields = {"license": F.lit(r["license"]), "wanted": F.array(*map(F.lit, wanted)), "least": F.lit(least), "most": F.lit(most)}
        listed.append(F.struct(*[value.alias(name) for name, value in fields.items()]))

    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.where(F.arrays_overlap(normal_words(text), F.array(*map(F.lit, telling))))
    words = F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.lower)
    rows = rows.withColumn("own", bigrams(words))
    shared = F.array_intersect("own", F.array(*map(F.lit, sorted(pairs))))
    possible = _bound(shared, lambda shared: F.filter(F.array(*listed), lambda t: F.size(F.array_intersect(shared, t["wanted"])) >= t["least"]))
    rows = rows.select("id", "text", "own", F.explode(possible).alias("template"))
    rows = rows.withColumn("runs", matching_runs(F.col("own"), F.col("template"), least_dice)).where(F.size("runs") > 0)
    # Words with what follows them; a passage ends before the white space after its last word.
    pieces = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*+"), F.lit(0))
    as_it_stands = lambda pieces, run: F.array_join(F.slice(pieces, run["start"] + 1, run["size"] + 1), "")
    shown = _bound(pieces, lambda pieces: F.transform("runs", lambda run: run.withField("passage", as_it_stands(pieces, run))))
    rows = rows.select("id", F.xxhash64("text").alias("name"), F.col("template.license").alias("license"), F.explode(shown).alias("run"))
    found = rows.select("id", "name", "license", "run.*").withColumn("order", F.struct(-F.col("dice"), "license")).distinct().checkpoint()

    # The best licence at each word tells which passages lose to another licence.
    word = Window.partitionBy("id", "name", "word")
    by_word = found.select("id", "name", "license", "start", "size", "order", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("size"))).alias("word"))
    by_word = by_word.withColumn("wins", F.min("order").over(word)["license"] == F.col("license"))
    best = by_word.groupBy("id", "name", "license", "start", "size").agg(F.min("wins").alias("wins")).where("wins").drop("wins")
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"b.{c}")) for c in best.columns]
    found = found.alias("f").join(best.alias("b"), same, "left_semi")
    passage = F.regexp_replace("passage", r"(?<=\S)\s[^\p{L}\p{N}]*+$", "")
    found = found.groupBy("id", "license").agg(F.min(F.struct((-F.col("dice")).alias("order"), passage.alias("passage"))).alias("best"))
    return found.select(F.col("id").alias(id_col), "license", "best.passage", (-F.col("best.order")).alias("dice"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents."""
    return scan_licenses(read_documents(spark, root))
