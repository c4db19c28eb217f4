"""Licence notices in documents: fixed phrases, and notices similar to known ones.

Known notices are short texts. A document is read in overlapping blocks of
words, and a block matches a notice when it contains a given share of the
notice's distinct words. The join is exact: words are ordered from rare to
frequent over the whole corpus, and a block that contains enough of a notice
must contain one of the notice's first few words in that order.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterprep.llm.stored import once, stored

# Phrases whose places are counted, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Wordings of common notices, with their labels.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("mit", "Released under the MIT License"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
               "with the License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
)

CONTAINED = 0.85  # share of a notice's distinct words that a block must contain

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def _places(words: Column, phrase: list[str], label: str) -> Column:
    """Array of (position, label) where the words of ``phrase`` stand consecutively."""
    def here(i):
        return reduce(and_, [F.get(words, i + k) == w for k, w in enumerate(phrase)])

    found = F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)
    return F.transform(found, lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))


def licence_notices(docs: DataFrame, notices=NOTICES, contained: float = CONTAINED) -> DataFrame:
    """One row per row of ``docs`` with the licences its whole text names.

    Reads ``doc_id`` and ``text``; null text counts as empty, repeated rows are
    each reported. Words are runs of digits, letters and other non-ASCII
    characters. ``n_base`` counts the places of ``PHRASES``, ``first_word`` and
    ``last_word`` are the first words of the first and last place (from 0, else
    null) and ``base_labels`` their labels. ``labels`` adds those of the
    ``notices`` found. ``score`` is 1 with a phrase, else the largest contained
    share of a notice found, else 0.
    """
    spark = docs.sparkSession
    known = sorted({(label, tuple(sorted(set(_words(text))))) for label, text in notices})
    vocabulary = sorted({w for _, words in known for w in words})
    span = max(len(_words(text)) for _, text in notices)
    # The full lower-case mapping changes no ASCII letter but A-Z, and no phrase
    # or notice has a letter outside ASCII.
    worded = docs.select("doc_id", F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(0)).alias("words"))

    listed = F.array(*map(F.lit, vocabulary))
    frequency = {r["word"]: r["count"] for r in worded.select(
        F.explode(F.array_intersect("words", listed)).alias("word")).groupBy("word").count().collect()}
    prefixes = []
    for i, (label, words) in enumerate(known):
        need = math.ceil(contained * len(words))
        rare_first = sorted(words, key=lambda w: (frequency.get(w, 0), w))
        prefixes += [(i, label, w, need, list(words)) for w in rare_first[:len(words) - need + 1]]
    index = spark.createDataFrame(prefixes, "notice int, label string, word string, need int, notice_words array<string>")

    none = F.array().cast("array<struct<at:int,label:string>>")
    first_words = F.array(*[F.lit(w) for w in sorted({p[2] for p in prefixes})])

    def read_words(words: Column) -> Column:
        places = F.concat(*[_places(words, phrase.split(), label) for phrase, label in PHRASES.items()])
        # A block is twice as long as the longest notice, and the next starts
        # halfway, so every notice lies within one.
        blocks = F.transform(F.sequence(F.lit(0), F.size(words) - 1, F.lit(span)),
                             lambda i: F.array_intersect(F.slice(words, i + 1, 2 * span), listed))
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.when(F.array_contains(words, "license"), places).otherwise(none).alias("places"),
                        F.when(F.arrays_overlap(words, first_words), blocks).alias("blocks"))

    read = stored(worded.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                                once(F.col("words"), read_words).alias("r")).select("row", "doc_id", "r.*"), "licence-blocks")

    matched = (read.select("row", F.explode("blocks").alias("block"))
               .select("row", "block", F.explode(F.array_intersect("block", first_words)).alias("word"))
               .join(F.broadcast(index), "word")
               .where(F.size("block") >= F.col("need"))
               .withColumn("common", F.size(F.array_intersect("block", "notice_words")))
               .where(F.col("common") >= F.col("need"))
               .groupBy("row").agg(F.collect_set("label").alias("similar"),
                                   F.max(F.col("common") / F.size("notice_words")).alias("share")))
    at, base = F.transform("places", lambda p: p["at"]), F.array_distinct(F.transform("places", lambda p: p["label"]))
    similar = F.coalesce("similar", F.array().cast("array<string>"))
    return read.join(matched, "row", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"), F.array_max(at).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, similar)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
