"""Find license statements in documents by voting on alignment diagonals.

Every pair of neighbouring words of a document is joined with the places of that pair in known license
texts. Each match votes for a diagonal, the difference between its places in the two texts: a copied
statement puts its votes on one diagonal, or on neighbouring ones where words were added or lost, while
chance matches scatter. Neighbouring diagonals are merged, and a span that covers enough of the license text is
verified: its words are compared with those of the text, and the license's name and version must be equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dashgov.llm.words import combined_hash, with_positions, word_hashes

# ASCII letters and digits and all non-ASCII characters form words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that count wherever their words stand consecutively, and the labels they give.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Public license statements by label; a document may hold a slightly altered copy. The runs of words after each
# text tell it from its siblings and must stand unaltered.
STATEMENTS = {
    "agpl-3.0": ("licensed under the GNU Affero General Public License, version 3",
                 ["GNU Affero General Public License", "version 3"]),
    "apache-2.0": ("Licensed under the Apache License, Version 2.0", ["Apache License", "Version 2"]),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met", []),
    "cc-by-4.0": ("Licensed under CC BY 4.0", ["CC BY 4.0"]),
    "cc-by-nc-4.0": ("Licensed under CC BY-NC 4.0", ["CC BY-NC 4.0"]),
    "cc-by-nc-nd-4.0": ("Licensed under CC BY-NC-ND 4.0", ["CC BY-NC-ND 4.0"]),
    "cc-by-nc-sa-4.0": ("Licensed under CC BY-NC-SA 4.0", ["CC BY-NC-SA 4.0"]),
    "cc-by-nd-4.0": ("Licensed under CC BY-ND 4.0", ["CC BY-ND 4.0"]),
    "cc-by-sa-4.0": ("Licensed under CC BY-SA 4.0", ["CC BY-SA 4.0"]),
    "gpl-2.0": ("licensed under the GNU General Public License, version 2", ["GNU General Public License", "version 2"]),
    "gpl-3.0": ("licensed under the GNU General Public License, version 3", ["GNU General Public License", "version 3"]),
    "isc": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted", []),
    "lgpl-2.0": ("licensed under the GNU Library General Public License, version 2",
                 ["GNU Library General Public License", "version 2"]),
    "lgpl-2.1": ("licensed under the GNU Lesser General Public License, version 2.1",
                 ["GNU Lesser General Public License", "version 2.1"]),
    "lgpl-3.0": ("licensed under the GNU Lesser General Public License, version 3",
                 ["GNU Lesser General Public License", "version 3"]),
    "mit": ("Released under the MIT License", ["MIT License"]),
    "mit-text": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", []),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                ["Mozilla Public License", "2.0"]),
}
# Diagonals at most this far apart belong to one copy.
DRIFT = 3


def _as_text(words: Column) -> Column:
    """Word hashes as a text in which any run of them can be searched."""
    return F.concat(F.lit(" "), F.array_join(words.cast("array<string>"), " "), F.lit(" "))


def _letters(words: Column, known_words: Column) -> Column:
    """One letter for each word that the known text has, so that edit distances of letters are those of words."""
    places = F.transform(words, lambda w: F.array_position(known_words, w).cast("int"))
    return F.array_join(F.transform(F.filter(places, lambda p: p > 0), lambda p: F.char(p + 32)), "")


def _is_copy(min_share: float) -> Column:
    """Whether the words in and around a span have the fixed runs, and those in it are the known text's in its order."""
    placed = F.flatten(F.transform("near", lambda n: F.transform(
        n["words"], lambda w, i: F.struct((n["start"] + i).alias("at"), w.alias("word")))))
    placed = F.array_sort(F.array_distinct(placed))
    inside = F.filter(placed, lambda x: x["at"].between(F.col("first"), F.col("last") + 1))
    known = F.col("known_words")
    edits = F.levenshtein(_letters(inside["word"], known), _letters(known, known))
    return F.forall("fixed", lambda run: F.contains(_as_text(placed["word"]), run)) \
        & (edits <= (1 - min_share) * F.size(known))


def _pairs_of(spark: SparkSession) -> DataFrame:
    """Word pairs of the phrases and statements: one row per place; as many as the constants above have words."""
    rows = [(t, label, True, []) for t, label in PHRASES.items()]
    rows += [(t, label, False, fixed) for label, (t, fixed) in STATEMENTS.items()]
    texts = spark.createDataFrame(rows, "known string, label string, is_phrase boolean, fixed array<string>") \
        .withColumn("known_words", word_hashes(F.col("known"), SEPARATORS)) \
        .withColumn("fixed", F.transform("fixed", lambda t: _as_text(word_hashes(t, SEPARATORS))))
    return with_positions(texts, "known_words", 2, "known_pos").select(
        "label", "is_phrase", "known_pos", (F.size("known_words") - 1).alias("known_pairs"), "known_words", "fixed",
        combined_hash(F.col("known_words"), F.col("known_pos"), (0, 1)).alias("pair"))


def license_spans(docs: DataFrame, min_share: float = 0.8) -> DataFrame:
    """Places of license phrases and statements: ``doc_id, label, is_phrase, first_word, last_word, share``.

    ``docs`` has ``doc_id, text``. A phrase counts only whole; a statement counts from ``min_share`` of its
    word pairs on, if its words stand in order and those that name the license are unaltered. Words
    count from 0. Null, empty and one-word texts give no rows.
    """
    words = docs.select("doc_id", word_hashes(F.col("text"), SEPARATORS).alias("words"))
    pairs = with_positions(words, "words", 2, "pos").select(
        "doc_id", "pos", "words", combined_hash(F.col("words"), F.col("pos"), (0, 1)).alias("pair"))
    known = _pairs_of(docs.sparkSession)
    diagonal = F.col("pos") - F.col("known_pos")
    start = F.greatest(diagonal - DRIFT, F.lit(0))
    # The words where the whole copy should stand, and a few around them.
    near = F.struct(start.alias("start"), F.slice("words", start + 1, diagonal + F.col("known_pairs") + 1 + DRIFT - start)
                    .alias("words"))
    votes = pairs.join(F.broadcast(known.drop("known_words", "fixed")), "pair").select(
        "doc_id", "label", "is_phrase", "known_pairs", "known_pos", "pos", diagonal.alias("diagonal"),
        F.when(~F.col("is_phrase"), near).alias("near"))
    diagonals = votes.groupBy("doc_id", "label", "is_phrase", "known_pairs", "diagonal").agg(
        F.collect_set("known_pos").alias("covered"), F.min("pos").alias("first"), F.max("pos").alias("last"),
        F.first("near").alias("near"))
    phrases = diagonals.where(F.col("is_phrase") & (F.size("covered") == F.col("known_pairs"))).select(
        "doc_id", "label", "is_phrase", "first", "last", F.lit(1.0).alias("share"))
    one_text = Window.partitionBy("doc_id", "label").orderBy("diagonal")
    merged = diagonals.where(~F.col("is_phrase")) \
        .withColumn("starts", (F.col("diagonal") - F.lag("diagonal").over(one_text) > DRIFT).cast("int")) \
        .withColumn("copy", F.sum(F.coalesce("starts", F.lit(0))).over(one_text)) \
        .groupBy("doc_id", "label", "is_phrase", "known_pairs", "copy").agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("n"),
            F.min("first").alias("first"), F.max("last").alias("last"), F.collect_list("near").alias("near"))
    share = F.col("n") / F.col("known_pairs")
    texts = known.where(~F.col("is_phrase") & (F.col("known_pos") == 0)).select("label", "known_words", "fixed")
    statements = merged.where(share >= min_share).join(F.broadcast(texts), "label").where(_is_copy(min_share)) \
        .select("doc_id", "label", "is_phrase", "first", "last", share.alias("share"))
    return phrases.unionByName(statements).select(
        "doc_id", "label", "is_phrase", F.col("first").cast("long").alias("first_word"),
        (F.col("last") + 1).cast("long").alias("last_word"), "share")


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of words, the places of phrases, its labels and the best match's share.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are of phrases alone (the first and last
    word at which one starts); ``labels`` adds those of statements. ``score`` is 0 where nothing was found.
    Documents that share an id each get the findings of all of them.
    """
    spans = license_spans(docs)
    phrase = F.col("is_phrase")
    found = spans.groupBy("doc_id").agg(
        F.count_if(phrase).alias("n_base"), F.min(F.when(phrase, F.col("first_word"))).alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(phrase, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"))
    sizes = docs.select("doc_id", F.size(word_hashes(F.col("text"), SEPARATORS)).cast("long").alias("n_words"))
    return sizes.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The license report of every document of the ``documents`` table."""
    return license_report(spark.read.parquet(f"{root}/documents.parquet"))
