"""License mentions and notices in texts, by voting for alignments with known wordings.

Every pair of neighbouring words of a text is hashed and joined with the places
of the same pair in the wordings. A hit votes for a diagonal, the distance
between the two places; a wording that stands in a text word for word gets all
its votes on one diagonal, one with words added or left out on neighbouring
diagonals, which are merged before the share of the wording found is checked.
Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that name a license wherever they stand, word for word.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Openings of license texts and usual notices; most of the wording suffices.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification are "
    "permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "you can redistribute it and or modify it under the terms of the gnu": "gnu",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by 4 0": "cc-by",
    "all rights reserved": "reserved",
}
LEAST_SHARE = 0.85
# In a notice of this many word pairs two words may differ, each of which breaks two pairs.
# Shorter ones differ from each other by a single word.
LONG_PAIRS = 10
BROKEN_PAIRS = 4
NEIGHBOURS = 2


def words_of(text: Column) -> Column:
    """Runs of letters and digits, in lower case; every character beyond ASCII counts as a letter."""
    parts = F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def word_pairs(words: Column) -> Column:
    """One hash for each word and the next."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                       lambda word, k: F.xxhash64(word, F.get(words, k + 1)))


def wordings(spark: SparkSession) -> DataFrame:
    """Every word pair of the fixed phrases and notices above: wording, label, exact, pairs, pair, place."""
    rows = [F.struct(F.lit(text).alias("wording"), F.lit(label).alias("label"),
                     F.lit(exact).alias("exact"))
            for exact, table in ((True, PHRASES), (False, NOTICES)) for text, label in table.items()]
    listed = spark.range(1).select(F.explode(F.array(*rows)).alias("w")).select("w.*")
    pairs = word_pairs(words_of(F.col("wording")))
    return listed.select("*", F.size(pairs).alias("pairs"), F.posexplode(pairs).alias("place", "pair"))


def license_places(docs: DataFrame) -> DataFrame:
    """Where texts hold a wording: row, text_hash, label, exact, first_word, share."""
    texts = docs.select(F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("row"),
                        F.xxhash64("text").alias("text_hash"),
                        words_of(F.col("text").cast("string")).alias("words"))
    pairs = texts.select("row", "text_hash", F.posexplode(word_pairs(F.col("words")))
                         .alias("at", "pair"))
    # The wordings are the constants above, so they always fit a broadcast.
    votes = pairs.join(F.broadcast(wordings(docs.sparkSession)), "pair").select(
        "row", "text_hash", "wording", "label", "exact", "pairs", "at", "place").distinct()
    where = ["row", "text_hash", "wording", "label", "exact", "pairs"]
    diagonals = votes.groupBy(*where, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.count(F.lit(1)).alias("votes"), F.min("at").alias("first"),
        F.collect_set("place").alias("places"))  # at most as many as the wording has
    exact = diagonals.filter("exact AND votes = pairs").select(
        "row", "text_hash", "label", "exact", F.col("diagonal").cast("long").alias("first_word"),
        F.lit(1.0).alias("share"))
    # Diagonals follow each other; one further away than a few words begins another place.
    line = Window.partitionBy("row", "text_hash", "wording").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(line) > NEIGHBOURS
    least = F.when(F.col("pairs") >= LONG_PAIRS, F.col("pairs") - BROKEN_PAIRS).otherwise(
        F.col("pairs") * LEAST_SHARE)
    merged = (diagonals.filter("NOT exact")
              .withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("nth", F.sum("new").over(line)).groupBy(*where, "nth")
              # A place of the wording counts once, however often the text repeats it.
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("votes"),
                   F.min("first").alias("first"))
              .filter(F.col("votes") >= least)
              .withColumn("share", F.col("votes") / F.col("pairs")))
    return exact.union(merged.select("row", "text_hash", "label", "exact",
                                     F.col("first").cast("long"), "share"))


def licenses(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the licenses its text names or states.

    n_words; n_base, the places of license phrases; first_word and last_word,
    where the first and last of them start (null if there is none);
    base_labels and labels, without and with notices, sorted; score, the
    largest share of a wording found. Null texts are empty. Rows that repeat
    get equal results; other columns are ignored.
    """
    base = F.col("exact")
    found = license_places(docs).groupBy("row", "text_hash").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).alias("last_word"),
        F.collect_set(F.when(base, F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"), F.max("share").alias("score"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64("text").alias("text_hash"),
                       F.size(words_of(F.coalesce(F.col("text").cast("string"), F.lit(""))))
                       .cast("long").alias("n_words"))
    joined = rows.withColumn("row", F.xxhash64("doc_id", "text_hash")).join(
        found, ["row", "text_hash"], "left")
    listed = [F.coalesce(F.array_join(F.array_sort(c), ","), F.lit("")).alias(c)
              for c in ("base_labels", "labels")]
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word", "last_word", *listed, F.coalesce("score", F.lit(0.0)).alias("score"))
