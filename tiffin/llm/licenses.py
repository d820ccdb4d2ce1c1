"""Find licence notices in texts by diagonal voting, with DataFrame functions only.

Every run of three words of every text is joined to the same runs in a small table of notices.
Matches of one notice that lie on one diagonal (position in the text minus position in the
notice) belong together.  Each diagonal is merged with its neighbours, so that a few inserted or
missing words do not break a notice.  The merged span is verified by its words: it counts when
enough of the notice's words stand in it, each word counting once, however often it is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.sources.tables import read_table

GRAM = 3
#: Words that may be missing or inserted between two parts of one notice.
SLACK = 5
MIN_COVER = 0.6

#: Fixed phrases; each place where their words stand together counts.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
#: First sentences of common licence notices, found also when slightly changed.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
                 "except in compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_array(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters in lower case; may begin or end with ''."""
    return F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _grams(words: str) -> Column:
    """A hash for each run of ``GRAM`` words, by the place of its first word."""
    all_words = F.col(words)
    return F.transform(
        all_words, lambda word, i: F.xxhash64(word, *(F.get(all_words, i + k) for k in range(1, GRAM)))
    )


def notice_grams(spark: SparkSession, phrases: tuple = PHRASES, notices: tuple = NOTICES) -> DataFrame:
    """Word runs of all notices: gram, notice, label, place, size, exact."""
    rows = [(i, *n, i < len(phrases)) for i, n in enumerate((*phrases, *notices))]
    words = spark.createDataFrame(rows, "notice int, label string, text string, exact boolean").withColumn(
        "words", word_array(F.col("text"))
    )
    size = F.size("words") - GRAM + 1
    return words.select("notice", "label", "exact", size.alias("size"), F.posexplode(_grams("words"))).where(
        F.col("pos") < F.col("size")
    ).select("notice", "label", "exact", "size", F.col("pos").alias("place"), F.col("col").alias("gram"))


def find_notices(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the notices in its whole text.

    ``n_base`` places hold a fixed phrase, the first and last at ``first_word`` and ``last_word``
    (words from 0; NULL if none); ``base_labels`` are theirs, ``labels`` also those of notices
    found in part, ``score`` is the largest share of a notice's words in one span.  NULL and empty texts have no words.
    Repeated rows are treated each.  Other columns are ignored.
    """
    empty_first = (F.element_at("words", 1) == "").cast("int")
    empty_last = ((F.element_at("words", -1) == "") & (F.size("words") > 1)).cast("int")
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", word_array(F.col("text")).alias("words")
    )
    # Only the runs leave this step: exploding next to the word array would copy it with every run.
    # The NULL before the runs keeps a row for texts without any match.
    runs = texts.select(
        "row", "doc_id", (F.size("words") - empty_first - empty_last).cast("long").alias("n_words"),
        empty_first.alias("shift"), F.array_prepend(_grams("words"), F.lit(None)).alias("grams"),
    ).select("row", "doc_id", "n_words", "shift", F.posexplode("grams").alias("at", "gram"))
    hits = (
        runs.join(F.broadcast(notices), "gram", "left")
        .where((F.col("at") == 0) | F.col("notice").isNotNull())
        .withColumn("at", F.col("at") - 1 - F.col("shift"))
        .repartition("row")
    )
    same_text = ("row", "doc_id", "n_words")
    diagonals = hits.groupBy(
        *same_text, "notice", "label", "exact", "size", (F.col("at") - F.col("place")).cast("long").alias("diagonal")
    ).agg(F.collect_set("place").alias("places"))

    # The frame holds at most 2 * SLACK + 1 diagonals, each with no more places than the notice has.
    near = Window.partitionBy("row", "notice").orderBy("diagonal").rangeBetween(-SLACK, SLACK)
    merged = F.when(~F.col("exact"), F.array_distinct(F.flatten(F.collect_list("places").over(near))))
    words = F.array_distinct(
        F.flatten(F.transform(F.coalesce(merged, "places"), lambda place: F.sequence(place, place + GRAM - 1)))
    )
    spans = diagonals.withColumn(
        "cover", F.when(F.col("notice").isNotNull(), F.size(words) / (F.col("size") + GRAM - 1))
    )
    base = F.col("exact") & (F.size("places") == F.col("size"))
    found = base | (~F.col("exact") & (F.col("cover") >= MIN_COVER))

    def labels(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return spans.groupBy(*same_text).agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("diagonal"))).alias("first_word"),
        F.max(F.when(base, F.col("diagonal"))).alias("last_word"),
        labels(base).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.max("cover"), F.lit(0.0)).alias("score"),
    ).drop("row")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document of the ``documents`` table."""
    return find_notices(read_table(spark, root, "documents"), notice_grams(spark))
