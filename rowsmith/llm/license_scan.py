"""Licence notices in documents, by Dice coefficient over word bigrams, with DataFrame functions only.

Every line of a text is normalised to lower-case words and compared to notice
templates.  A Dice coefficient of at least t needs the smaller of the two sets
to have t / (2 - t) times the larger one's bigrams, so each template names the
numbers of bigrams that can match it, and a join on that number leaves only
those lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.sources.tables import read_table

# Notices as projects usually write them, by SPDX licence id.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Licensed under the 3-Clause BSD License."),
    ("ISC", "Licensed under the ISC License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
]


def bigrams(text: Column) -> Column:
    """Distinct pairs of neighbouring words; words are lower-cased runs of letters and digits."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                                       F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, dice: float = 0.8) -> DataFrame:
    """(doc_id, line, license, dice): the licence that each line of ``text`` names, lines counted from 0.

    A line names the licence of the template closest to it, if their Dice
    coefficient is at least ``dice``; ties go to the smaller licence id.
    Null and empty texts have no lines.  doc_id may repeat; each row is scanned.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame(notices or NOTICES, "license string, notice string").select(
        "license", bigrams(F.col("notice")).alias("template"))
    fewest, most = F.ceil(F.size("template") * F.lit(dice / (2 - dice)) - 1e-9), F.floor(
        F.size("template") * F.lit((2 - dice) / dice) + 1e-9)
    by_size = templates.where("size(template) > 0").withColumn("n", F.explode(F.sequence(fewest, most)))
    lines = (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "words"))
             .withColumn("pairs", bigrams(F.col("words"))).withColumn("n", F.size("pairs").cast("bigint")))
    score = 2 * F.size(F.array_intersect("pairs", "template")) / (F.col("n") + F.size("template"))
    matches = lines.join(F.broadcast(by_size), "n").withColumn("dice", score).where(F.col("dice") >= dice)
    return (matches.groupBy("doc_id", "line", "words")
            .agg(F.min(F.struct(-F.col("dice"), "license")).alias("best"))
            .select("doc_id", "line", F.col("best.license").alias("license"), (-F.col("best.col1")).alias("dice")))


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document of ``folder``."""
    return scan_licenses(read_table(spark, folder, "documents"))
