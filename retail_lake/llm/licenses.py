"""Licences of files: from their own notices, or from the nearest licence file above them.

Every line of a file is compared with templates of licence notices by the cosine of
their TF-IDF vectors.  The templates are the reference collection for the inverse
document frequencies; a word in none of them weighs as much as the rarest.  A file
without a notice inherits from the nearest ancestor directory with a licence file, found
by joins on the directories' paths.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm.text import words

SIMILARITY = 0.6
# Words too common in any text to point to a notice; they are in no vector.
COMMON_WORDS = ("a", "all", "by", "file", "in", "is", "of", "source", "style", "terms", "the", "this", "to", "under", "use", "work")
FILE_SHARE = 0.5  # a licence file has at least this share of its words in notices

# Names of licences and the notices by which files usually state them.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("Proprietary", "All rights reserved."),
)


def _vectors(templates: tuple) -> tuple[list[tuple[str, dict[str, float], float]], dict[str, float], float]:
    """Template vectors with their lengths, the weights of words, and that of unknown words."""
    texts = [(name, text.lower().replace(",", " ").replace(".", " ").replace("-", " ").split()) for name, text in templates]
    texts = [(name, [w for w in ws if w not in COMMON_WORDS]) for name, ws in texts]
    found_in = Counter(w for _, ws in texts for w in set(ws))
    idf = {w: math.log((1 + len(texts)) / (1 + n)) + 1 for w, n in found_in.items()}
    vectors = []
    for name, ws in texts:
        vector = {w: n * idf[w] for w, n in Counter(ws).items()}
        vectors.append((name, vector, math.sqrt(sum(x * x for x in vector.values()))))
    return vectors, idf, math.log(1 + len(texts)) + 1


def _needed_words(templates: tuple, similarity: float) -> list[str]:
    """Words of which a line must hold one to reach the similarity with any template.

    A line without a template's heaviest words has at most the cosine that the other
    words' share of the vector allows.
    """
    needed = set()
    for _, vector, length in _vectors(templates)[0]:
        rest = length**2
        for word, weight in sorted(vector.items(), key=lambda x: (-x[1], x[0])):
            if math.sqrt(max(0.0, rest)) < similarity * length:
                break
            needed.add(word)
            rest -= weight**2
    return sorted(needed)


def _nearest_template(templates: tuple):
    @F.pandas_udf("struct<license:string,score:double>")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vectors, idf, unknown = _vectors(templates)
        for lines in batches:
            rows = []
            for line in lines:
                own = {w: n * idf.get(w, unknown) for w, n in Counter(w for w in line if w not in COMMON_WORDS).items()}
                length = math.sqrt(sum(x * x for x in own.values())) or 1.0
                scores = [(sum(x * v.get(w, 0.0) for w, x in own.items()) / length / norm, name) for name, v, norm in vectors]
                score, name = max(scores, key=lambda x: x[0])
                rows.append((name, score))
            yield pd.DataFrame(rows, columns=["license", "score"])

    return nearest


def license_of_files(
    files: DataFrame,
    path_col: str = "path",
    text_col: str = "text",
    templates: tuple = TEMPLATES,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """``files`` with ``license``, ``license_score`` and ``license_from``.

    ``license_from`` is the file's own path where it has a notice, else the path of the
    licence file in the nearest directory above; all three are NULL without either.  Of
    several notices the most similar counts, then the first by name.  A licence file is
    one that consists mainly of notices.  NULL and empty texts have no notice, and a NULL
    path inherits nothing.  Columns of these names are replaced.
    """
    needed = "|".join(_needed_words(templates, similarity))
    lines = files.where(F.lower(text_col).rlike(rf"\b(?:{needed})\b")).select(
        F.col(path_col).alias("path"), F.xxhash64(text_col).alias("version"), F.size(words(F.col(text_col))).alias("n"),
        F.explode(F.split(F.lower(text_col), "\n")).alias("line"),
    )
    notices = (
        lines.where(F.col("line").rlike(rf"\b(?:{needed})\b"))
        .withColumn("words", words(F.col("line")))
        .withColumn("t", _nearest_template(templates)("words"))
        .where(F.col("t.score") >= similarity)
        .groupBy("path", "version", "n")
        .agg(F.max(F.struct("t.score", "t.license")).alias("best"), F.sum(F.size("words")).alias("in_notices"))
        .select("path", "version", "best", (F.col("in_notices") >= FILE_SHARE * F.col("n")).alias("is_license_file"))
    )
    folder = lambda path: F.regexp_replace(path, "/?[^/]*$", "")
    of_folder = (
        notices.where("is_license_file and path is not null")
        .groupBy(folder(F.col("path")).alias("above"))
        .agg(F.min(F.struct("path", "best")).alias("file"))
    )
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (
        files.select(folder(F.col(path_col)).alias("folder")).where("folder is not null").distinct()
        .select("folder", F.explode(above).alias("above"))
        .join(of_folder, "above")
        .groupBy("folder")
        .agg(F.max_by("file", F.length("above")).alias("file"))
        .select(F.col("folder").alias("__folder"), F.col("file").alias("__file"))
    )
    own = notices.select(F.col("path").alias("__path"), F.col("version").alias("__version"), F.col("best").alias("__best"))
    same = F.col(path_col).eqNullSafe(F.col("__path")) & (F.col("__text") == F.col("__version"))
    has_own = F.col("__best").isNotNull()
    return (
        files.withColumn("__text", F.xxhash64(text_col))  # so that the text itself need not be shuffled
        .join(own, same, "left")
        .join(inherited, folder(F.col(path_col)) == F.col("__folder"), "left")
        .withColumns({
            "license": F.coalesce("__best.license", "__file.best.license"),
            "license_score": F.coalesce("__best.score", "__file.best.score"),
            "license_from": F.when(has_own, F.col(path_col)).otherwise(F.col("__file.path")),
        })
        .drop("__text", "__path", "__version", "__best", "__folder", "__file")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence of every document; a document's directory is its source."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = F.concat_ws("/", "source", F.col("doc_id").cast("string"))
    return license_of_files(docs.select("doc_id", path.alias("path"), "text")).select(
        "doc_id", "path", "license", "license_score", "license_from"
    )
