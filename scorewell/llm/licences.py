"""Licence statements in documents, by the Dice coefficient of word bigrams.

The licence templates are looked for at any place of a text, across line breaks and comment
marks and next to other words. Two texts with a and b bigrams reach a coefficient of at most
2 min(a, b) / (a + b), which bounds the length of a statement. A coefficient of d also takes
d / (2 - d) of a template's bigrams, so a text without certain words of it cannot get there;
a plain text search for these words drops most prose. The others meet the small template table
through the bigrams they share, and every stretch from one shared bigram to another is compared.

One word can tell a licence from its neighbour and hardly move the coefficient. So neighbouring
licences, and statements that deny one, have templates of their own, of which the likeliest wins;
and a stretch must hold the version that its template names.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEAST_DICE = 0.8
#: Words that any prose has; other words tell licence statements better.
COMMON = frozenset("and any are be by for from in is of or that the this to under use with you".split())

#: Licence statements and notices in common use: name and text.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License v3.0."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License v3.0."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License v3.0."),
    (
        "LGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("all-rights-reserved", "All rights reserved."),
]

#: Creative Commons licences: short and long names of their terms, and the versions with their scope.
COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
COMMONS_VERSIONS = {"4.0": "International", "3.0": "Unported"}
for _short, _long in COMMONS.items():
    for _version, _scope in COMMONS_VERSIONS.items():
        _name = f"CC-{_short}-{_version}"
        TEMPLATES.append((_name, f"Licensed under CC {_short} {_version}."))
        TEMPLATES.append((_name, f"This work is licensed under a Creative Commons {_long} {_version} {_scope} License."))

#: Licence name of templates that deny a licence; what they match is no statement.
DENIED = ""
#: Short statements, each of which is a denial with "not" before its verb.
TEMPLATES += [
    (DENIED, re.sub("(?i)(licensed|released) under", r"not \1 under", text))
    for _, text in TEMPLATES
    if re.search("(?i)(licensed|released) under", text) and len(text) < 120
]


def bigrams(text: Column) -> Column:
    """The pairs of neighbouring words in order; case, punctuation and spacing do not matter."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.filter(pairs, lambda pair: pair.isNotNull())


def names_version(bigram: Column) -> Column:
    """Whether a bigram is a word and the first part of a version number, such as "version 3" or "license v3"."""
    return bigram.rlike(r"^\D+ v?\d+$")


def template_bigrams(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """One row per template and bigram: template (its number), licence, length, size (distinct bigrams), bigram,
    version (whether the bigram leads up to a version number) and versions (how many do)."""
    entries = [F.struct(F.lit(k).alias("template"), F.lit(n).alias("licence"), F.lit(t).alias("text")) for k, (n, t) in enumerate(templates)]
    table = spark.range(1).select(F.inline(F.array(*entries))).withColumn("pairs", bigrams(F.col("text")))
    distinct = F.array_distinct("pairs")
    versions = F.size(F.filter(distinct, names_version)).alias("versions")
    table = table.select("template", "licence", F.size("pairs").alias("length"), F.size(distinct).alias("size"), versions, F.explode(distinct).alias("bigram"))
    return table.withColumn("version", names_version(F.col("bigram")))


def likeliest_stretch(hits: Column, k: Column, first: Column) -> Column:
    """The best coefficient of a stretch that begins with hit `first`, number `k` of `hits`: start, dice and end.

    Hits are the places of a template's bigrams in a text, each with the place `before` where the
    same bigram stood last, so that a repeated one counts once.
    """
    start = first["place"]

    def extend(state: Column, hit: Column) -> Column:
        shared = state["shared"] + F.coalesce(hit["before"] < start, F.lit(True)).cast("int")
        n = state["n"] + 1
        dice = 2 * shared / (hit["place"] - start + 1 - n + shared + F.col("size"))
        best = F.greatest(state["best"], F.struct(dice.alias("dice"), (-hit["place"]).alias("back")))
        return F.struct(n.alias("n"), shared.alias("shared"), best.alias("best"))

    nothing = F.struct(F.lit(0.0).alias("dice"), (-start).alias("back"))
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("shared"), nothing.alias("best"))
    best = F.aggregate(F.slice(hits, k + 1, F.col("reach")), none, extend, lambda state: state["best"])
    return F.struct(start.alias("start"), best.alias("best"))


def without_overlaps(stretches: Column) -> Column:
    """Stretches in their order, without those that share a place with an earlier one that stays."""

    def add(kept: Column, new: Column) -> Column:
        taken = F.exists(kept, lambda old: (old["start"] <= new["end"]) & (new["start"] <= old["end"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(new)))

    return F.aggregate(stretches, F.slice(stretches, 1, 0), add)


def telling_words(text: str, least: float) -> set[str]:
    """Words of a template of which a passage with a coefficient of `least` has at least one."""
    words = re.findall(r"[^\W_]+", text.lower())
    pairs = set(zip(words, words[1:], strict=False))
    needed, chosen = least / (2 - least) * len(pairs), set()
    for word in sorted(set(words), key=lambda w: (w in COMMON, -len(w), w)):
        if len(pairs) < needed:
            break
        chosen.add(word)
        pairs = {pair for pair in pairs if word not in pair}
    return chosen


def find_licences(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    least: float = LEAST_DICE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Licences stated in each document: doc_id, licence and dice, the best coefficient of any stretch of words.

    Documents without a statement, without text or without an id have no row; repeated rows count once.
    """
    known = template_bigrams(docs.sparkSession, templates)
    telling = sorted(set().union(*(telling_words(t, least) for _, t in templates)))
    telling = [word for word in telling if not any(other != word and other in word for other in telling)]

    def possible(column: str) -> Column:
        # The array of one text is there so that the text is put in lower case once, not once a word.
        def has_any(text: Column) -> Column:
            return reduce(Column.__or__, [F.contains(text, F.lit(word)) for word in telling])

        return F.exists(F.array(F.lower(F.col(column))), has_any)

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("body")).where("doc_id is not null")
    # Texts are told apart by a hash, as an id can have several.
    one_text = ["doc_id", "copy"]
    pairs = docs.where(possible("body")).select("doc_id", F.xxhash64("body").alias("copy"), F.posexplode(bigrams(F.col("body"))).alias("place", "bigram"))
    # The templates are a fixed list of short texts, so their bigrams fit every executor.
    met = pairs.join(F.broadcast(known), "bigram").repartition(*one_text)
    before = F.lag("place").over(Window.partitionBy(*one_text, "template", "bigram").orderBy("place"))
    # A repeated row has the same bigrams at the same places.
    met = met.withColumn("before", before).where("before is null or before < place")
    hits = F.sort_array(F.collect_list(F.struct("place", "before", F.when(F.col("version"), F.col("bigram")).alias("version")))).alias("hits")
    shared = F.count_if(F.col("before").isNull()).alias("shared")
    likely = met.groupBy(*one_text, "template", "licence", "length", "size", "versions").agg(hits, shared)
    likely = likely.where(F.col("shared") >= least / (2 - least) * F.col("size") - 1e-9)
    likely = likely.withColumn("reach", F.ceil((2 - least) / least * F.col("length")).cast("int"))
    stretches = F.transform("hits", lambda hit, k: likeliest_stretch(F.col("hits"), k, hit))
    found = likely.select(*one_text, "template", "licence", "hits", "versions", F.explode(stretches).alias("at")).where(F.col("at.best.dice") >= least)
    inside = F.filter("hits", lambda hit: hit["version"].isNotNull() & hit["place"].between(F.col("at.start"), -F.col("at.best.back")))
    found = found.where(F.size(F.array_distinct(F.transform(inside, lambda hit: hit["version"]))) == F.col("versions"))
    # The likeliest licence of a place counts; among equals the longer statement, then the first of the templates.
    shortness = (F.col("at.start") + F.col("at.best.back")).alias("shortness")
    ranked = F.struct((-F.col("at.best.dice")).alias("rank"), shortness, "template", "at.start", (-F.col("at.best.back")).alias("end"), "licence")
    texts = found.groupBy(*one_text).agg(F.sort_array(F.collect_list(ranked)).alias("ranked"))
    stated = texts.select("doc_id", F.explode(without_overlaps(F.col("ranked"))).alias("at"))
    return stated.where(F.col("at.licence") != DENIED).groupBy("doc_id", "at.licence").agg(F.max(-F.col("at.rank")).alias("dice"))
