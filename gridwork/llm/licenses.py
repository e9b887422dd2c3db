"""Licences of files: by what their headers say, or else by the nearest licence file above them.

Lines that speak of licences are compared with templates by the cosine of their TF-IDF
weights. Equal lines are compared once, however many files hold them. A file without
a licence of its own takes that of the nearest directory above it with a licence file.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwork.llm.staging import staged

# A notice that only reserves all rights. Any licence beside it counts more.
RESERVED = "Proprietary"
# How common licences name themselves: in notices of file headers, in titles, and in sentences of their texts.
NOTICES = {
    "MIT": ["Released under the MIT License.", "The MIT License (MIT)",
            "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "GNU GENERAL PUBLIC LICENSE",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3.", "GNU LESSER GENERAL PUBLIC LICENSE"],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3.", "GNU AFFERO GENERAL PUBLIC LICENSE"],
    "MPL-2.0": ["Subject to the terms of the Mozilla Public License, version 2.0.", "Mozilla Public License Version 2.0"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license.", "BSD 3-Clause License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0, Creative Commons Attribution 4.0 International.", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0, Creative Commons Attribution ShareAlike 4.0 International.",
                     "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0, Creative Commons Attribution NonCommercial 4.0 International.",
                     "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal.", "CC0 1.0 Universal Public Domain Dedication"],
    RESERVED: ["All rights reserved.", "Copyright (c) All rights reserved.",
               "Copyright. All rights reserved. Do not copy or distribute without permission."],
}
SPEAKS_OF_IT = r"(?i)licen[cs]e|copyright|all rights reserved|public domain|SPDX|©|redistribution and use"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"


def templates(spark: SparkSession) -> DataFrame:
    """Each licence's notices, and the tag by which source files name it."""
    tags = [(name, f"SPDX-License-Identifier: {name}") for name in NOTICES if name != RESERVED]
    return spark.createDataFrame([(name, n) for name, notices in NOTICES.items() for n in notices] + tags, "license string, notice string")


def match_lines(lines: DataFrame, known: DataFrame, threshold: float) -> DataFrame:
    """(line, license, score) of the most similar template for each distinct line at or above ``threshold``."""
    def counted(df: DataFrame, key: str, text: str) -> DataFrame:
        words = F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.\p{N}+)*"), F.lit(0)))
        return df.select(F.col(key), words.alias("word")).groupBy(key, "word").agg(F.count("*").alias("n"))

    terms = counted(known, "notice", "notice")
    total = known.agg(F.countDistinct("notice").alias("total"))
    rarity = terms.groupBy("word").agg(F.count("*").alias("have")).join(F.broadcast(total)).select(
        "word", (F.log((1 + F.col("total")) / (1 + F.col("have"))) + 1).alias("rarity"))
    unknown = total.select((F.log(1.0 + F.col("total")) + 1).alias("unknown"))
    theirs = terms.join(rarity, "word").select("notice", "word", (F.col("n") * F.col("rarity")).alias("theirs"))
    sizes = theirs.groupBy("notice").agg(F.sqrt(F.sum(F.col("theirs") ** 2)).alias("size")).join(known, "notice")
    ours = (counted(lines.distinct(), "line", "line").join(rarity, "word", "left").join(F.broadcast(unknown))
            .select("line", "word", (F.col("n") * F.coalesce("rarity", "unknown")).alias("ours")))
    norms = ours.groupBy("line").agg(F.sqrt(F.sum(F.col("ours") ** 2)).alias("norm"))
    scores = (ours.join(theirs, "word").groupBy("line", "notice").agg(F.sum(F.col("ours") * F.col("theirs")).alias("dot"))
              .join(sizes, "notice").join(norms, "line")
              .select("line", "license", (F.col("dot") / (F.col("size") * F.col("norm"))).alias("score")))
    best = scores.groupBy("line").agg(F.max(F.struct("score", "license")).alias("best"))
    return best.select("line", "best.license", "best.score").where(F.col("score") >= threshold)


def scan_licenses(files: DataFrame, known: DataFrame | None = None, threshold: float = 0.6) -> DataFrame:
    """One row per row of ``files`` (doc_id, path, text): doc_id, path, license, score, found_in.

    ``found_in`` is the file's own path, or the directory whose licence file it inherits
    from. All three are null where neither has a licence; a null path inherits nothing.
    Of several licences in a file or directory, the most similar one counts, then the
    last by name; a notice that only reserves all rights gives way to any licence. Other
    columns are ignored.
    """
    known = known if known is not None else templates(files.sparkSession)
    # Texts are searched once; every later step reads the few lines found.
    files = staged(files.select("doc_id", "path", F.filter(F.split("text", r"\r?\n"), lambda x: x.rlike(SPEAKS_OF_IT)).alias("lines")), "license-lines")
    lines = files.where(F.size("lines") > 0).select("doc_id", "path", F.explode("lines").alias("line"))
    own = (lines.join(match_lines(lines.select("line"), known, threshold), "line")
           .groupBy("doc_id", "path").agg(F.max(F.struct((F.col("license") != RESERVED).alias("named"), "score", "license")).alias("own")))
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    granted = (own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(folder.alias("folder")).agg(F.max("own").alias("granted")))
    above = (files.where("path IS NOT NULL").select(folder.alias("inside")).distinct()
             .select("inside", F.explode(F.transform(F.sequence(F.lit(0), F.size(F.split("inside", "/"))),
                                                     lambda k: F.concat_ws("/", F.slice(F.split("inside", "/"), F.lit(1), k)))).alias("folder"))
             .distinct().join(granted, "folder")
             .groupBy("inside").agg(F.max_by(F.struct("folder", "granted"), F.length("folder")).alias("near")))
    return (files.select("doc_id", "path", folder.alias("inside"))
            .join(own.select(F.col("doc_id").alias("own_id"), F.col("path").alias("own_path"), "own"),
                  F.col("doc_id").eqNullSafe(F.col("own_id")) & F.col("path").eqNullSafe(F.col("own_path")), "left")
            .join(above, "inside", "left")
            .select("doc_id", "path", F.coalesce("own.license", "near.granted.license").alias("license"),
                    F.coalesce("own.score", "near.granted.score").alias("score"),
                    F.when(F.col("own").isNotNull(), F.coalesce("path", F.lit(""))).otherwise(F.col("near.folder")).alias("found_in")))
