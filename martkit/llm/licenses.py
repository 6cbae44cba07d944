"""Find licence notices in texts by voting for diagonals.

Every run of three words of a text is looked up among those of the known notices. A hit votes for the
distance between its place in the text and its place in the notice, the diagonal; a notice quoted in full
collects all its votes on one diagonal, an edited one on a few neighbours. All of it is DataFrame work.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm._common import ascii_lower, read_table
from martkit.session import literal_rows

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RUN = 3
#: Diagonals this close belong to one quotation; it counts if this share of the notice's words is there,
#: within a stretch at most this many times as long as the notice.
NEIGHBOURS, LEAST_SHARE, MOST_STRETCH = 2, 0.8, 1.25
#: Some licences differ from others in these words alone; a quotation must have the same ones as the notice.
DISTINCTIONS = (r"\battribution .*non ?commercial\b", r"\battribution .*share ?alike\b", r"\battribution .*no ?deriv", r"\b(lesser|library) general\b", r"\baffero general\b")


class Notice(NamedTuple):
    """A text to find. An exact one must stand word by word; another may be edited a little."""

    label: str
    text: str
    exact: bool = False


PHRASES = (
    Notice("mit", "under the mit license", exact=True),
    Notice("apache-2", "apache license version 2", exact=True),
    Notice("cc-by-nc", "cc by nc", exact=True),
)
#: Sentences that the licences themselves ask to be quoted.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Notice("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Notice("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    Notice("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"),
    Notice("gpl", "this work is licensed under the gnu general public license"),
    Notice("lgpl", "this work is licensed under the gnu lesser general public license"),
    Notice("agpl", "this work is licensed under the gnu affero general public license"),
    Notice("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    Notice("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    Notice("cc-by-nd", "this work is licensed under a creative commons attribution noderivatives 4 0 international license"),
    Notice("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
    Notice("cc-by-nc-sa", "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license"),
    Notice("cc-by-nc-nd", "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international license"),
)


def scan_licenses(
    spark: SparkSession, docs: DataFrame, notices: Sequence[Notice] = PHRASES + NOTICES, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Per document: its words, the places of exact notices, and the labels of all notices found.

    Returns ``(id, n_words, n_base, first_word, last_word, base_labels, labels, score)``. ``n_base`` counts
    every place of an exact notice, ``first_word`` and ``last_word`` are the smallest and largest word at
    which one starts (null without any), and ``score`` is the largest share of a notice that was found. A
    null text counts as empty. Rows equal in id and text count once; rows that share only the id stay apart.
    """
    runs, distinct = [], {pattern: [] for pattern in DISTINCTIONS}
    for n, notice in enumerate(notices):
        words = re.findall(WORD, notice.text.lower())
        if len(words) < RUN:
            raise ValueError(f"a notice needs {RUN} words at least: {notice.text!r}")
        for pattern, having in distinct.items():
            having += [n] * bool(re.search(pattern, " ".join(words)))
        runs += [(n, notice.label, notice.exact, len(words), at, *words[at : at + RUN]) for at in range(len(words) - RUN + 1)]
    word_names = [f"w{k}" for k in range(RUN)]
    known = literal_rows(spark, ["notice", "label", "exact", "notice_words", "notice_at", *word_names], runs).withColumn("run", F.xxhash64(*word_names))

    text = F.coalesce(F.col(text_column), F.lit(""))
    split = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0)).alias("words"))
    # One row for each word, and one after the last, which stands for the document itself.
    placed = split.select("id", "text_hash", "words", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("at"))
    here = [F.get("words", F.col("at") + k) for k in range(RUN)]
    same = F.col("text_run") == F.col("run")
    for k, word in enumerate(word_names):
        same &= here[k] == F.col(word)
    following = F.slice("words", F.col("at") + 1, F.ceil(MOST_STRETCH * F.col("notice_words")).cast("int"))
    hits = (
        placed.withColumn("text_run", F.xxhash64(*here)).join(F.broadcast(known), same, "left")
        .where((F.col("at") == F.size("words")) | F.col("notice").isNotNull())
        .select("id", "text_hash", "at", F.when(F.col("at") == F.size("words"), F.size("words")).alias("n_words"), "notice", "label", "exact", "notice_words", "notice_at", (F.col("at") - F.col("notice_at")).alias("diagonal"), F.when(~F.col("exact"), following).alias("following"))
        .repartition("id", "text_hash")
    )
    document, notice = ["id", "text_hash"], ["notice", "label", "exact", "notice_words"]
    diagonals = hits.groupBy(*document, *notice, "diagonal").agg(
        F.max("n_words").alias("n_words"), F.collect_set("notice_at").alias("found"), F.min("at").alias("start"), F.max("at").alias("stop"), F.min_by("following", "at").alias("following")
    )
    in_order = Window.partitionBy(*document, "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > NEIGHBOURS, F.lit(True))
    complete = F.col("exact") & (F.size("found") == F.col("notice_words") - RUN + 1)
    spans = (
        diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(in_order)).withColumn("place", F.when(complete, F.col("diagonal")))
        .groupBy(*document, *notice, "span").agg(
            F.max("n_words").alias("n_words"), F.count("place").alias("places"), F.min("place").alias("first"), F.max("place").alias("last"),
            F.flatten(F.collect_list("found")).alias("found"), (F.max("stop") - F.min("start") + RUN).alias("stretch"),
            F.min_by("following", "start").alias("following"),
        )
    )
    words_found = F.flatten(F.transform("found", lambda at: F.array(*(at + k for k in range(RUN)))))
    share = F.size(F.array_distinct(words_found)) / F.col("notice_words")
    quoted = ~F.col("exact") & (share >= LEAST_SHARE) & (F.col("stretch") <= MOST_STRETCH * F.col("notice_words"))
    quotation = F.array_join(F.slice("following", 1, F.col("stretch")), " ")
    for pattern, having in distinct.items():
        quoted &= quotation.rlike(pattern) == F.col("notice").isin(having)
    labels = lambda found: F.array_join(F.sort_array(F.collect_set(F.when(found, F.col("label")))), ",")
    return spans.groupBy(*document).agg(
        F.max("n_words").cast("long").alias("n_words"), F.sum("places").alias("n_base"), F.min("first").cast("long").alias("first_word"), F.max("last").cast("long").alias("last_word"),
        labels(F.col("places") > 0).alias("base_labels"), labels((F.col("places") > 0) | quoted).alias("labels"), F.coalesce(F.max(share), F.lit(0.0)).alias("score"),
    ).drop("text_hash").withColumnRenamed("id", id_column)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(spark, read_table(spark, tables_dir, "documents"))
