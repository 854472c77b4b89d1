"""Find license names and notices in texts by voting on diagonals.

Every run of words in a text is looked up among the runs of the templates. A hit
votes for a diagonal: the text's word number less the template's. A template
that stands in the text as written gets all votes on one diagonal; words added
or left out shift the rest to a neighbouring one, so close diagonals are merged
before the share of the template that they cover is checked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Names that stand for a license wherever their words stand together.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Further names, found in the same way.
MORE_PHRASES = {
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
}
#: The standard notices by which files are put under a license; a text may change some of their words.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions""",
    "apache": """you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer.""",
}
PHRASE_RUN, NOTICE_RUN = 2, 5


@dataclass(frozen=True)
class Template:
    """A text to look for: ``share`` of its word runs must be found, on diagonals at most ``drift`` apart."""

    label: str
    text: str
    run: int
    share: float
    drift: int
    base: bool = False


TEMPLATES = (
    *[Template(label, phrase, PHRASE_RUN, 1.0, 0, True) for phrase, label in PHRASES.items()],
    *[Template(label, phrase, PHRASE_RUN, 1.0, 0) for phrase, label in MORE_PHRASES.items()],
    *[Template(label, notice, NOTICE_RUN, 0.5, 8) for label, notice in NOTICES.items()],
)


def _words(text: Column) -> Column:
    return F.coalesce(F.array_remove(F.split(F.lower(text), SEPARATORS), ""), F.array())


def _runs_of(texts: DataFrame, *keep: str) -> DataFrame:
    """The word runs of ``texts`` with their ``length``, ``code``, first word's number ``at`` and words ``run``.

    One more row per text, of ``length`` 0, has the number of its words as ``at``.
    """
    shifted = [F.slice("words", k + 1, F.greatest(F.size("words"), F.lit(1))).alias(f"w{k}") for k in range(NOTICE_RUN)]
    rows = texts.select(*keep, F.posexplode(F.concat(F.arrays_zip(*shifted), F.array(F.lit(None)))).alias("at", "run"))

    def coded(length: int) -> Column:
        return F.struct(F.lit(length).alias("length"), F.xxhash64(F.lit(length), *[F.col(f"run.w{k}") for k in range(length)]).alias("code"))

    whole = F.array(coded(0))
    runs = F.when(F.col("run").isNull(), whole).otherwise(F.array(coded(PHRASE_RUN), coded(NOTICE_RUN)))
    return rows.select(*keep, "at", "run", F.inline(runs))


def _template_runs(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """The runs of every template, and one row without a template that each text's last row meets."""
    rows = [(k, t.label, t.text, t.run, t.share, t.drift, t.base) for k, t in enumerate(templates)]
    rows.append((None, None, "", 0, 0.0, 0, False))
    table = spark.createDataFrame(
        rows, "template int, label string, text string, needed int, share double, drift int, base boolean"
    ).withColumn("words", _words(F.col("text"))).withColumn("runs", F.size("words") - F.col("needed") + 1)
    found = _runs_of(table, "template", "label", "needed", "share", "drift", "base", "runs")
    complete = (F.col("length") == F.col("needed")) & (F.col("at") < F.col("runs"))
    return found.where(complete).withColumnsRenamed({"at": "place", "run": "same"}).drop("needed")


def license_places(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Where templates stand in the texts.

    One row per place: ``key``, ``text_code`` (a hash of the text, which tells rows
    with equal keys apart), ``label``, ``base``, ``first_word`` (from 0), ``covered``
    (the share of the template's word runs found there) and ``copies`` (how many
    equal rows have it). One more row per text has a null ``label`` and its number
    of words as ``first_word``.
    """
    body = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_code"), _words(F.col(text)).alias("words"))
    hits = _runs_of(body, "key", "text_code").join(F.broadcast(_template_runs(docs.sparkSession, templates)), ["length", "code"])
    for k in range(NOTICE_RUN):  # equal codes are not proof of equal words
        hits = hits.where((F.col("length") <= k) | F.col(f"run.w{k}").eqNullSafe(F.col(f"same.w{k}")))

    template = ["key", "text_code", "template", "label", "base", "share", "drift", "runs"]
    diagonals = hits.groupBy(*template, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("found"), F.count("*").alias("votes")
    )
    in_order = Window.partitionBy(*template).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.col("drift")
    spans = (
        diagonals.withColumn("copies", (F.col("votes") / F.size("found")).cast("long"))
        .withColumn("starts", F.when(apart, 1).otherwise(0))
        .withColumn("span", F.sum("starts").over(in_order))
        .groupBy(*template, "span")
        .agg(
            F.min("diagonal").alias("diagonal"), F.max("copies").alias("copies"),
            F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"),
        )
        .withColumn("covered", F.size("found") / F.col("runs"))
    )
    return spans.where("covered >= share").select(
        "key", "text_code", "label", "base", F.greatest("diagonal", F.lit(0)).cast("long").alias("first_word"), "covered", "copies"
    )


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Every document with the licenses it names.

    Returns the key, ``n_words``, ``n_base`` (places of the phrases in ``PHRASES``),
    ``first_word`` and ``last_word`` (the first and last of these, from word 0),
    ``base_labels``, ``labels`` (of all templates; both sorted, joined by commas)
    and ``score``, the largest share of a template found in one place. A document
    without any has 0, nulls and empty labels. Null texts count as empty; equal
    rows have equal results; no rows give no rows.
    """
    whole, base = F.col("label").isNull(), F.col("base")
    labels = lambda kept: F.array_join(F.array_sort(F.collect_set(F.when(kept, F.col("label")))), ",")
    scanned = license_places(docs, key, text, templates).groupBy("key", "text_code").agg(
        F.max(F.when(whole, F.col("first_word"))).alias("n_words"),
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(~whole).alias("labels"),
        F.coalesce(F.max(F.when(~whole, F.col("covered"))), F.lit(0.0)).alias("score"),
        F.max(F.when(whole, F.col("copies"))).alias("copies"),
    )
    results = [F.col(c) for c in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")]
    again = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return scanned.select(F.col("key").alias(key), *results, again.alias("_copy")).drop("_copy")
