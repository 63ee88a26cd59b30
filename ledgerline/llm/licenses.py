"""Licences of files, from notices in their text or from the nearest licence file above them.

A notice is compared with templates by the cosine of sparse TF-IDF vectors. Every paragraph
and every line of a file is a candidate; an SPDX tag names its licence itself. Most paragraphs are ruled out early:
each template has a few words so rare that a text without all of them can't be similar
enough, whatever else it holds. All work is in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_COSINE = 0.7
#: Short notices, titles, header paragraphs and telling clauses of common licences, by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-only", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0-only", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
)
#: Licences whose full text also holds the notice of another: a file with both has the first.
CONTAINS = (("BSD-3-Clause", "BSD-2-Clause"), ("GPL-2.0-only", "GPL-2.0-or-later"), ("GPL-3.0-only", "GPL-3.0-or-later"))
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"
#: Paragraphs end at lines without letters or digits, and before numbered clauses.
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*(?=\n|\d{1,2}[.)]\s)"
SPDX_TAG = r"SPDX-License-Identifier:[ \t]*([\w.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+-]+)*)"


def words(text: Column) -> Column:
    """The distinct words and numbers of a text, in lower case."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != ""))


def weighted_templates(files: DataFrame, templates: DataFrame) -> DataFrame:
    """Weight of each word of each template: ``template, license, word, weight, norm``.

    A word weighs the logarithm of the number of files over the number of those that have it.
    """
    terms = templates.withColumn("template", F.monotonically_increasing_id()).select(
        "template", "license", F.explode(words(F.col("text"))).alias("word")
    )
    wanted = F.array(*(F.lit(row["word"]) for row in terms.select("word").distinct().orderBy("word").collect()))
    found = files.select(F.explode(F.array_intersect(words(F.col("text")), wanted)).alias("word"))
    known = found.groupBy("word").agg(F.count("*").alias("files"))
    total = files.agg(F.count("*").alias("total"))
    weighted = terms.join(F.broadcast(known), "word", "left").crossJoin(F.broadcast(total))
    weighted = weighted.withColumn("weight", F.expr("ln((total + 1) / (coalesce(files, 0) + 0.5))")).where("weight > 0")
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weighted.join(norms, "template").select("template", "license", "word", "weight", "norm", "total")


def telling_words(weights: list, least_cosine: float) -> list[str]:
    """Words of which a text must have one to reach ``least_cosine`` with some template.

    The words left out of a template have too little weight together.
    """
    found: set[str] = set()
    for template in {row["template"] for row in weights}:
        own = sorted((row for row in weights if row["template"] == template), key=lambda row: (row["weight"], row["word"]))
        light = 0.0
        for row in own:
            light += row["weight"] ** 2
            if light >= (least_cosine * row["norm"]) ** 2 * (1 - 1e-9):
                found.add(row["word"])
    return sorted(found)


def own_licenses(files: DataFrame, templates: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """The best-matching licence of each file that has a notice: ``path, license, cosine``."""
    weights = weighted_templates(files, templates).checkpoint()
    telling = telling_words(weights.collect(), least_cosine)
    if not telling:
        return files.select("path", F.lit(None).cast("string").alias("license"), F.lit(0.0).alias("cosine")).where("false")
    told = lambda part: F.arrays_overlap(words(F.col(part)), F.array(*map(F.lit, telling)))
    paragraphs = files.where("path is not null").select("path", F.explode(F.split("text", PARAGRAPH_END)).alias("paragraph"))
    parts = (
        paragraphs.where(told("paragraph"))
        .select("path", F.explode(F.array_distinct(F.concat(F.array("paragraph"), F.split("paragraph", "\n")))).alias("part"))
        .where(told("part"))
        .select("path", words(F.col("part")).alias("words"))
        .checkpoint()
    )
    notices = parts.select("words").distinct().withColumn("word", F.explode("words"))
    idf = weights.select("word", "weight").distinct()
    total = F.broadcast(weights.select(F.log(F.max("total") * 2 + 2).alias("rarest")))
    sized = (
        notices.join(F.broadcast(idf), "word", "left")
        .crossJoin(total)
        .groupBy("words")
        .agg(F.sqrt(F.sum(F.coalesce("weight", "rarest") ** 2)).alias("size"))
    )
    shared = notices.join(F.broadcast(weights), "word").groupBy("words", "template", "license", "norm")
    scores = shared.agg(F.sum(F.col("weight") ** 2).alias("dot")).join(sized, "words")
    scores = scores.withColumn("cosine", F.col("dot") / (F.col("norm") * F.col("size"))).where(F.col("cosine") >= least_cosine)
    best = scores.groupBy("words").agg(F.max(F.struct("cosine", "license")).alias("best"))
    found = parts.join(best, "words").groupBy("path", "best.license").agg(F.max("best.cosine").alias("cosine"))
    found = found.groupBy("path").agg(F.collect_list(F.struct("cosine", "license")).alias("found"))
    for outer, inner in CONTAINS:
        kept = f"filter(found, one -> one.license != '{inner}' or not array_contains(found.license, '{outer}'))"
        found = found.withColumn("found", F.expr(kept))
    return found.select("path", F.array_max("found").alias("best")).select("path", "best.license", "best.cosine")


def tagged_licenses(files: DataFrame) -> DataFrame:
    """The licence that each file's first SPDX tag names: ``path, license, cosine``, the cosine being one."""
    tagged = files.where(F.col("path").isNotNull() & F.col("text").contains("SPDX-License-Identifier:"))
    named = tagged.select("path", F.regexp_extract("text", SPDX_TAG, 1).alias("license")).where("license != ''")
    return named.groupBy("path").agg(F.max("license").alias("license")).withColumn("cosine", F.lit(1.0))


def parent(path: Column) -> Column:
    """The directory of a path, without the slash; empty for the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, templates: DataFrame | None = None, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """The licence of each ``path, text`` row, its own or inherited.

    A file with an SPDX tag has the licence that it names, else that of the template nearest to one of its
    notices by cosine. Others inherit
    from the licence file in the nearest directory above them, their own directory first. Returns
    ``path, license, cosine, inherited_from``, one row per input row; ``cosine`` is null for inherited licences, and
    all three are null where nothing applies. Null texts have no notice; null paths have no licence.

    ``templates`` has ``license, text`` rows, by default :data:`NOTICES`, and must be small.
    """
    if templates is None:
        templates = files.sparkSession.createDataFrame(NOTICES, "license string, text string")
    tagged = tagged_licenses(files)
    similar = own_licenses(files, templates, least_cosine).join(tagged.select("path"), "path", "left_anti")
    own = similar.unionByName(tagged).checkpoint()
    name = F.element_at(F.split("path", "/"), -1)
    above = own.where(name.rlike(LICENSE_FILE)).groupBy(parent(F.col("path")).alias("above"))
    above = above.agg(F.max(F.struct("cosine", "license", "path")).alias("from"))
    folders = files.select(parent(F.col("path")).alias("folder")).where("folder is not null").distinct()
    steps = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    inherited = (
        folders.withColumn("above", F.explode(F.array_distinct(ancestors)))
        .join(above, "above")
        .groupBy("folder")
        .agg(F.max_by("from", F.length("above")).alias("from"))
    )
    return (
        files.select("path", parent(F.col("path")).alias("folder"))
        .join(own, "path", "left")
        .join(inherited, "folder", "left")
        .select(
            "path",
            F.coalesce("license", "from.license").alias("license"),
            "cosine",
            F.when(F.col("license").isNull(), F.col("from.path")).alias("inherited_from"),
        )
    )
