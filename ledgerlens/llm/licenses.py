"""License notices in training texts, found by an exact containment join.

A block matches a notice if it holds at least a given share of the notice's distinct
words, among them those that tell its license from others. Blocks are the lines of a
text and, as notices are often wrapped, the words around each line break, enough on
either side for the longest notice. There the words must also stand about as close
together as in the notice, so that a short one is not put together from unrelated
lines. The words of all notices are ordered by how many documents hold them, rarest
first. A matching block must then hold one of the first few words of the notice in
that order (its prefix), must have enough words at all, and must have enough left
after the first common one. Only blocks that pass these filters are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import work_path

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATORS_IN_LINE = r"[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases whose words, standing next to each other, carry a label by themselves.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# The sentences by which licenses are usually declared, with their label and the words
# that tell them from similar sentences of other licenses.
NOTICES = [
    ("apache", "apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "redistribution",
     "Redistribution and use in source and binary forms, with or without modification, "
     "are permitted provided that the following conditions are met"),
    ("cc-by", "creative commons attribution",
     "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "cc by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "cc by nc", "Licensed under CC BY-NC 4.0"),
    ("gpl", "gnu public", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "gnu public",
     "you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation"),
    ("mit", "mit", "Released under the MIT License"),
    ("mit", "associated",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
     "software and associated documentation files"),
    ("mpl", "mozilla",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("reserved", "reserved", "All rights reserved"),
    ("lgpl", "lesser",
     "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
     "License as published by the Free Software Foundation"),
    ("agpl", "affero",
     "you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
     "License as published by the Free Software Foundation"),
    ("isc", "purpose fee",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
     "without fee is hereby granted"),
    ("epl", "eclipse",
     "This program and the accompanying materials are made available under the terms of the "
     "Eclipse Public License 2.0"),
    ("unlicense", "unencumbered", "This is free and unencumbered software released into the public domain"),
    ("cc0", "waived",
     "To the extent possible under law, the author has waived all copyright and related or "
     "neighboring rights to this work"),
    ("cc-by-sa", "cc by sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "commons sharealike",
     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "commons noncommercial",
     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]
# Machine-readable lines name the license by its short identifier; versions don't matter.
NOTICES += [(label, f"spdx {name}", f"SPDX-License-Identifier: {name}") for label, name in [
    ("agpl", "AGPL"), ("apache", "Apache"), ("bsd", "BSD"), ("cc-by", "CC-BY"), ("cc-by-nc", "CC-BY-NC"),
    ("cc-by-sa", "CC-BY-SA"), ("cc0", "CC0"), ("epl", "EPL"), ("gpl", "GPL"), ("isc", "ISC"), ("lgpl", "LGPL"),
    ("mit", "MIT"), ("mpl", "MPL"), ("unlicense", "Unlicense")]]


def words(text: Column) -> Column:
    """Lower-cased runs of digits, letters and non-ASCII characters; none for NULL."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _words_before_breaks(text: Column) -> Column:
    """For each line break, the number of words before it."""
    spaced = F.replace(F.lower(text), F.lit("\n"), F.lit(" \n "))
    parts = F.array_remove(F.split(spaced, SEPARATORS_IN_LINE), "")
    breaks = F.array_compact(F.transform(parts, lambda part, at: F.when(part == "\n", at)))
    return F.transform(breaks, lambda at, earlier: at - earlier)


def _array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _places(found: Column, phrase: list[str], label: str) -> Column:
    """(label, first word) wherever the words of ``phrase`` stand in a row in ``found``."""
    def here(word: Column, at: Column) -> Column:
        match = word == phrase[0]
        for k, other in enumerate(phrase[1:], 1):
            match = match & F.coalesce(F.get(found, at + k) == other, F.lit(False))
        return F.when(match, F.struct(F.lit(label).alias("label"), at.cast("long").alias("word")))
    none = F.array().cast("array<struct<label:string,word:bigint>>")
    return F.when(F.array_contains(found, phrase[0]) & F.array_contains(found, phrase[-1]),
                  F.array_compact(F.transform(found, here))).otherwise(none)


def scan_licenses(documents: DataFrame, *, text: str = "text", containment: float = 0.8,
                  phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str, str]] = NOTICES) -> DataFrame:
    """``documents`` without ``text``, with what was found in each.

    ``n_words``; ``phrases``: (label, first word) of every place of a phrase;
    ``notices``: (label, line, wrapped, containment) of every block that holds at
    least the share ``containment`` of a notice's words and all its telling words,
    lines counted from 0. The block is the line itself or, if ``wrapped``, the words
    around the break that ends it, so neighbouring blocks can give the same notice. NULL texts have no words. Every
    input row gives one row, repeated rows too. Columns with the names of the results
    are replaced.
    """
    spark = documents.sparkSession
    split = [(label, _words(telling), sorted(set(_words(notice)))) for label, telling, notice in notices]
    vocabulary = sorted({w for _, telling, own in split for w in telling + own})

    # One row per word of the notices, counted over all documents.
    counted = documents.select(F.explode(F.array_intersect(_array(vocabulary), words(F.col(text)))).alias("word"))
    counts = {r["word"]: r["count"] for r in counted.groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))

    prefixes, first_words, longest = [], set(), 0
    for number, (label, telling, own) in enumerate(split):
        own = sorted(own, key=order.index)
        need = max(1, -int(-containment * len(own) // 1))
        # The more words are needed, the less they meet by chance: long notices may
        # have other words in between.
        span = len(_words(notices[number][2])) + max(0, need - 8)
        longest = max(longest, span)
        for at, word in enumerate(own[:len(own) - need + 1]):
            prefixes.append((number, label, telling, own, need, span, at, word))
            first_words.add(word)
    prefixes = spark.createDataFrame(
        prefixes, "notice int, label string, telling array<string>, own array<string>, need int, span int, "
                  "own_at int, word string")

    def block(line: Column, wrapped: bool, own: Column) -> Column:
        run = own if wrapped else F.lit(None).cast("array<string>")
        return F.struct(line.alias("line"), F.lit(wrapped).alias("wrapped"), run.alias("run"),
                        F.array_intersect(_array(order), own).alias("block"))

    lines = F.transform(F.split(F.col(text), "\n"), lambda line, at: block(at, False, words(line)))
    around = F.transform(_words_before_breaks(F.col(text)), lambda before, at: block(at, True, F.slice(
        "_words", F.greatest(before - longest, F.lit(0)) + 1, F.least(before, F.lit(longest)) + longest)))
    likely = F.when(F.arrays_overlap("_words", _array(sorted(first_words))),
                    F.filter(F.concat(lines, around),
                             lambda x: F.arrays_overlap(x["block"], _array(sorted(first_words)))))
    found = F.concat(*[_places(F.col("_words"), phrase.split(" "), label) for phrase, label in phrases.items()])
    others = [c for c in documents.columns if c not in (text, "n_words", "phrases", "notices")]
    folder = work_path(spark, "licenses")
    (documents.withColumn("_words", words(F.col(text)))
     .select(*others, F.size("_words").cast("long").alias("n_words"), found.alias("phrases"),
             likely.alias("_blocks"), F.monotonically_increasing_id().alias("_row"))
     .write.parquet(folder))
    scanned = spark.read.parquet(folder)

    blocks = scanned.select("_row", F.explode("_blocks").alias("x")).select("_row", "x.*")
    left = F.least(F.size("block") - F.col("at"), F.size("own") - F.col("own_at"))

    def common(found: Column) -> Column:
        """The number of the notice's words in ``found``; 0 without all telling ones."""
        told = F.size(F.array_except("telling", found)) == 0
        return F.when(told, F.size(F.array_intersect(found, "own"))).otherwise(0)

    closest = F.array_max(F.transform("run", lambda _, at: common(F.slice("run", at + 1, F.col("span")))))
    matches = (blocks.select("*", F.posexplode("block").alias("at", "word"))
               .join(F.broadcast(prefixes), "word")
               .filter((F.size("block") >= F.col("need")) & (left >= F.col("need")))
               .filter(common(F.col("block")) >= F.col("need"))
               .withColumn("common", F.when(F.col("wrapped"), closest).otherwise(common(F.col("block"))))
               .filter(F.col("common") >= F.col("need"))
               .groupBy("_row", "line", "wrapped", "notice")
               .agg(F.first("label").alias("label"), F.first(F.col("common") / F.size("own")).alias("containment"))
               .groupBy("_row").agg(F.array_sort(F.collect_list(
                   F.struct("label", F.col("line").cast("long").alias("line"), "wrapped", "containment")))
                    .alias("notices")))
    none = F.array().cast(matches.schema["notices"].dataType)
    return (scanned.join(matches, "_row", "left")
            .select(*others, "n_words", "phrases", F.coalesce("notices", none).alias("notices")))


def _words(notice: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in notice.lower()).split()
