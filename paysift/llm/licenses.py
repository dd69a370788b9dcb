"""License notices in documents by diagonal voting.

Every pair of neighbouring words is joined to the places where it stands in license texts. A place
in the document less the place in the text is a diagonal: words that follow each other like in
the license vote for the same one. Neighbouring diagonals are merged, so that a notice with a few
words added or left out stays whole; those with all of a text's pairs are places of their own. What
counts is how much of the license text a place covers, so repeated words don't add up. Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.llm.rows import table, texts_of

#: Phrases that name a license wherever they stand word by word.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

#: Openings of license texts and notices of at most 64 words, found even if some words differ. Those of three words must be whole, so
#: that the last one tells them apart.
NOTICES = {
    "apache-notice": "licensed under the apache license version 2 0 the license you may not use this file except in"
    " compliance with the license you may obtain a copy of the license at",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that"
    " the following conditions are met",
    "cc-by-nc": "cc by nc",
    "cc-by-sa": "cc by sa",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of the gnu"
    " general public license as published by the free software foundation",
    "lgpl": "gnu lesser general public license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and"
    " associated documentation files the software to deal in the software without restriction",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
}

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Diagonals at most so far apart are one place; so much of a notice's word pairs must be there.
NEAR_DIAGONALS, LEAST_SHARE = 4, 0.6


def word_pairs(text: Column) -> Column:
    """Each word with the next one; the last alone, then an empty text at the place after it."""
    words = F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NO_WORD), "")
    following = F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1)))
    pairs = F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), F.coalesce(b, F.lit(""))))
    return F.concat(pairs, F.array(F.lit("")))


def license_pairs(spark: SparkSession) -> DataFrame:
    """Places of word pairs in all license texts, and the empty pair that ends every document."""
    rows = [("", "", 0, 1, False)]
    for texts, exact in ((PHRASES, True), (NOTICES, False)):
        for label, text in texts.items():
            words = text.split()
            rows += [(label, " ".join(p), i, len(words) - 1, exact) for i, p in enumerate(zip(words, words[1:]))]
    names = ("label", "license_pair", "license_place", "n_pairs", "exact")
    structs = [F.struct(*[F.lit(value).alias(name) for name, value in zip(names, row)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs))).withColumn("pair_hash", F.xxhash64("license_pair"))


def covered(places: str) -> Column:
    """The places of a license text as bits of one number."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col(places)))


def find_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: `id`, `n_words` and `found`, an array of the license texts' places.

    A place has `label`, `first_word` (from 0), `last_word`, `share` (of the license text's word
    pairs) and `exact` (a phrase of `PHRASES`, whole). Null texts have no words. Repeated rows
    each get a result; other columns are ignored.
    """
    texts = texts_of(documents, id_column, text_column).withColumn("row", F.monotonically_increasing_id())
    pairs = texts.select("row", "id", F.posexplode(word_pairs(F.col("text"))).alias("place", "pair"))
    votes = (
        pairs.withColumn("pair_hash", F.xxhash64("pair"))
        .join(F.broadcast(license_pairs(documents.sparkSession)), "pair_hash")
        .where("pair = license_pair")
        .groupBy("row", "id", "label", "n_pairs", "exact", (F.col("place") - F.col("license_place")).alias("diagonal"))
        .agg(
            F.count("*").alias("votes"),
            covered("license_place").alias("covered"),
            F.min("place").alias("first_word"),
            (F.max("place") + 1).alias("last_word"),
        )
        .withColumn("whole", F.expr("votes = n_pairs"))
        .where("whole or (not exact and votes > 1)")
    )
    along = Window.partitionBy("row", "label", "whole").orderBy("diagonal")
    apart = F.col("whole") | (F.col("diagonal") - F.lag("diagonal").over(along) > NEAR_DIAGONALS)
    places = (
        votes.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("place", F.sum("starts").over(along))
        .groupBy("row", "id", "label", "n_pairs", "exact", "whole", "place")
        .agg(F.bit_or("covered").alias("covered"), F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"))
        .withColumn("share", F.bit_count("covered") / F.col("n_pairs"))
        .where((F.col("share") >= LEAST_SHARE) & (F.col("last_word") - F.col("first_word") <= 2 * F.col("n_pairs")))
    )
    place = F.struct("label", "first_word", "last_word", "share", "exact")
    return places.groupBy("row", "id").agg(
        F.max(F.when(F.col("label") == "", F.col("first_word"))).cast("long").alias("n_words"),
        F.collect_list(F.when(F.col("label") != "", place)).alias("found"),
    ).drop("row")


def labels(found: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    found, base = F.col("found"), F.filter("found", lambda place: place["exact"])
    return find_licenses(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["first_word"]).cast("long").alias("first_word"),
        F.array_max(base["first_word"]).cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(found).alias("labels"),
        F.coalesce(F.array_max(found["share"]), F.lit(0.0)).alias("score"),
    )
