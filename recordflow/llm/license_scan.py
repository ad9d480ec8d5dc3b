"""Licence phrases and notices in documents, found by diagonal voting.

Every rolling two-word gram of a document is hashed and joined to the positions
of the same gram in a small set of templates.  A hit at document word ``p`` and
template word ``t`` votes for the diagonal ``p - t``: the place where the
template would begin.  Diagonals a few words apart, as an inserted or missing
word makes them, are merged, and a merged span counts when it confirms enough of
the template.  A short phrase must be there word for word.

The templates are constants of this module or arguments, so the broadcast side
has a fixed size.  Texts are never shuffled: each document sends one row of its
own and one for each hit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordflow.llm.words import ASCII_GAPS, read_corpus_table, word_hashes


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    exact: bool = False


PHRASES = (
    Template("mit", "mit license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("gpl", "general public license", exact=True),
)

#: Notices as the licences' own texts word them.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
             "and associated documentation files the software to deal in the software without restriction"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the "
             "license at unless required by applicable law or agreed to in writing software distributed under the "
             "license is distributed on an as is basis"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
             "general public license as published by the free software foundation"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
             "is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
    Template("cc", "this work is licensed under a creative commons attribution"),
)

#: Pairs of these words are in any English text; templates are not indexed by them.
FUNCTION_WORDS = frozenset("a an and any are as at be by for free in is it not of on or that the this to use with you".split())

#: Gram hash that stands for the document itself, so that one without a hit keeps its row.
_SELF = 0


def _gram(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def template_positions(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """Where each indexed gram stands in each template."""
    rows = [(None, None, False, 0, 0, None, None)]
    for number, template in enumerate(templates):
        words = template.text.split()
        pairs = [
            (i, a, b) for i, (a, b) in enumerate(zip(words, words[1:], strict=False))
            if template.exact or not {a, b} <= FUNCTION_WORDS
        ]
        rows += [(number, template.label, template.exact, len(pairs), i, a, b) for i, a, b in pairs]
    table = spark.createDataFrame(
        rows, "template int, label string, exact boolean, grams int, at int, first string, second string"
    )
    return table.withColumn(
        "gram", F.when(F.col("template").isNull(), F.lit(_SELF).cast("long"))
        .otherwise(_gram(F.xxhash64("first"), F.xxhash64("second")))
    )


def scan_licenses(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: tuple[Template, ...] = PHRASES,
    notices: tuple[Template, ...] = NOTICES,
    max_shift: int = 3,
    min_share: float = 0.6,
) -> DataFrame:
    """One row for each row of ``docs``: its words, phrase places and labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    phrases, ``labels`` and ``score`` (the best confirmed share of a template) of
    phrases and notices.  Words are runs of ASCII letters and digits and non-ASCII
    characters, without regard to case.  A NULL or empty text has no words and no
    labels; rows with a repeated or NULL id keep results of their own.
    """
    spark = docs.sparkSession
    templates = F.broadcast(template_positions(spark, phrases + notices))
    words = word_hashes(docs, id_col, text_col, ASCII_GAPS).withColumn("n_words", F.size("words").cast("long"))
    # place 0 is the document itself, place p + 1 its word p
    grams = words.select(
        "row", "id", "n_words", "words", F.posexplode(F.concat(F.array(F.lit(0).cast("long")), "words")).alias("place", "word")
    ).withColumn(
        "gram", F.when(F.col("place") == 0, F.lit(_SELF).cast("long")).otherwise(_gram(F.col("word"), F.get("words", F.col("place"))))
    )
    # the last word has no successor, and its hash alone must not count as a gram
    whole = (F.col("place") == 0) | (F.col("place") < F.col("n_words"))
    hits = grams.where(whole).join(templates, "gram").select(
        "row", "id", "n_words", "template", "label", "exact", "grams", (F.col("place") - 1 - F.col("at")).alias("diagonal"), "at"
    )
    document = ["row", "id", "n_words"]
    place = [*document, "template", "label", "exact", "grams"]
    votes = hits.groupBy(*place, "diagonal").agg(F.collect_set("at").alias("seen"))
    # a set of template positions is no longer than its template
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | F.col("template").isNull() | (F.col("diagonal") - F.lag("diagonal").over(along) > max_shift)
    spans = (
        votes.withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("begins").over(along.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*place, "span")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("seen"), F.min("diagonal").alias("start"))
        .withColumn("share", F.col("seen") / F.greatest("grams", F.lit(1)))
    )
    found = F.col("template").isNotNull() & (F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(min_share))
    base = found & F.col("exact")
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy(*document).agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start").cast("long"))).alias("first_word"),
        F.max(F.when(base, F.col("start").cast("long"))).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row").withColumnRenamed("id", id_col)


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))
