"""Licence scan by diagonal voting.

Licence phrases and notices are templates of words. Each run of ``K`` words of a
document is hashed and joined with the template positions of the same hash. A
match at word ``i`` of the document and word ``j`` of the template votes for the
diagonal ``i - j``: the place where the template would begin. Votes on one
diagonal, or on neighbouring ones where words were added or left out, form a
span. A span counts once enough of the template's positions have voted for it.

The templates are a fixed list that is broadcast, so the word runs of the corpus
are matched where they are read and only matches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.rows import ROW, row_key

K = 2

# Short names that must stand word by word, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Further names and the opening words of licence notices, with their labels.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

# Runs made of these words alone stand in any text and say nothing about licences.
FUNCTION_WORDS = {"a", "any", "and", "are", "for", "in", "is", "it", "may", "not", "of", "or", "the", "this", "to", "with", "you"}

GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_words(text: Column) -> Column:
    """The lower-cased words of a text; null has none.

    Only A-Z may change the words' ASCII letters: of all other letters, the
    Kelvin sign alone would turn into one, so it is replaced before.
    """
    folded = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("Å")))
    return F.array_remove(F.split(folded, GAP), "")


def template_positions(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per telling run of ``K`` words in a template, with its position there."""
    rows = []
    for number, (words, label) in enumerate([*phrases.items(), *notices.items()]):
        w = words.split()
        if len(w) < K:
            raise ValueError(f"a template needs {K} words or more: {words!r}")
        runs = [(j, w[j : j + K]) for j in range(len(w) - K + 1) if number < len(phrases) or set(w[j : j + K]) - FUNCTION_WORDS]
        rows += [(number, label, number < len(phrases), len(runs), j, run) for j, run in runs]
    return spark.createDataFrame(rows, "template int, label string, phrase boolean, runs int, at int, run array<string>")


def license_spans(
    docs: DataFrame,
    row_id: str = "doc_id",
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    min_cover: float = 0.8,
    slack: int = 3,
) -> DataFrame:
    """Verified licence spans, one row per document, template and place.

    Returns the row key, ``label``, ``phrase``, ``start`` (word, from 0),
    ``places`` (exact places of a phrase within the span), ``last_start`` and
    ``cover`` (share of the template's runs found). Diagonals at most ``slack``
    words apart belong to one span. Documents without licence text, empty and
    null ones have no row; repeated rows give the spans of one.
    """
    templates = template_positions(docs.sparkSession, phrases, notices)
    templates = templates.select("*", F.xxhash64(*(F.col("run")[i] for i in range(K))).alias("run_hash"))
    words = license_words(F.col(text))
    shifted = [words if i == 0 else F.slice(words, i + 1, F.size(words)) for i in range(K)]
    runs = (
        docs.select(row_key(row_id, text), F.posexplode(F.arrays_zip(*(s.alias(f"w{i}") for i, s in enumerate(shifted)))))
        .select(ROW, "pos", *(F.col("col")[f"w{i}"].alias(f"w{i}") for i in range(K)))
        .where(F.col(f"w{K - 1}").isNotNull())
    )
    same_words = F.array(*(F.col(f"w{i}") for i in range(K))) == F.col("run")
    votes = runs.join(F.broadcast(templates), (F.xxhash64(*(F.col(f"w{i}") for i in range(K))) == F.col("run_hash")) & same_words)
    template = ["template", "label", "phrase", "runs"]
    diagonals = votes.groupBy(ROW, *template, (F.col("pos") - F.col("at")).alias("start")).agg(F.collect_set("at").alias("found"))

    along = Window.partitionBy(ROW, "template").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(along) > slack, F.lit(True))
    exact = F.col("phrase") & (F.size("found") == F.col("runs"))
    return (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy(ROW, *template, "span")
        .agg(
            F.min(F.when(exact | ~F.col("phrase"), F.col("start"))).alias("start"),
            F.max(F.when(exact, F.col("start"))).alias("last_start"),
            F.sum(exact.cast("long")).alias("places"),
            F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("covered"),
        )
        .withColumn("cover", F.col("covered") / F.col("runs"))
        .where(F.when(F.col("phrase"), F.col("places") > 0).otherwise(F.col("cover") >= min_cover))
        .select(ROW, "label", "phrase", "start", "last_start", "places", "cover")
    )


def license_report(docs: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its words, licence phrases and labels.

    ``n_base`` counts the places of all phrases, ``first_word`` and ``last_word``
    are the smallest and largest of their starts, ``labels`` also names licences
    known by their notices, and ``score`` is the best cover. Documents without a
    licence have zero places, null starts, empty labels and score 0.
    """
    phrase = F.col("phrase")
    names = lambda column: F.array_join(F.sort_array(F.collect_set(column)), ",")
    found = license_spans(docs, row_id, text).groupBy(ROW).agg(
        F.sum("places").alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max("last_start").cast("long").alias("last_word"),
        names(F.when(phrase, F.col("label"))).alias("base_labels"),
        names("label").alias("labels"),
        F.max("cover").alias("score"),
    )
    counted = docs.select(row_key(row_id, text), F.size(license_words(F.col(text))).cast("long").alias("n_words"))
    return counted.join(found, ROW, "left").select(
        F.col(f"{ROW}.id").alias(row_id),
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
