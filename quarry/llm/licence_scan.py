"""Licences of files, in DataFrame functions alone.

A file's own licence is the template with the highest TF-IDF cosine to one of its
passages: every sentence that speaks of rights, wherever it stands, and for
licence files (LICENSE, COPYING, ...) the whole text as well.  A file without one
inherits that of the nearest directory above it, its own included, that holds a
licence file; the directories are matched by joins on their paths.  A licence file
without a matching template ends the search, and files below it have no licence.

Only passages that speak of rights are taken apart, and their terms are summed
before each shuffle.  The weights that are broadcast depend on the templates
alone.  Directories are resolved once each; where one holds very many files, adaptive
execution splits them in the last join, which has one row per directory on its other side.

Null and empty texts have no licence of their own.  A file with a null path
inherits nothing.  Repeated rows each get the same result.  Ties go to the
licence, and then the file, that sorts first.  An empty table gives an empty result.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

#: Words that every passage worth comparing holds.
RIGHTS = r"(?i)licen[cs]e|copyright|redistribut|permission|public domain|free software|creative commons|cc[ -]by"
#: Names of files that hold the licence of their directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([._-].*)?$"
#: Least cosine of a passage to a template.
SIMILAR = 0.6


def _terms(text: Column) -> Column:
    """Lower-case words and version numbers, repeats included."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([a-z0-9]+(?:\.[0-9]+)*)"), F.lit(1))


def _passages(text: Column, is_licence: Column) -> Column:
    """The sentences of a text that speak of rights, and all of a licence file's text."""
    plain = F.regexp_replace(text, r"(?m)^[ \t]*(?:#+|//+|/?\*+/?|;+|--+)[ \t]*", "")
    sentences = F.filter(F.split(plain, r"\n\s*\n|(?<=[.!?])\s+"), lambda s: s.rlike(RIGHTS))
    lines = F.filter(F.split(plain, r"\n"), lambda s: s.rlike(RIGHTS))
    whole = F.when(is_licence, F.array(plain)).otherwise(F.array().cast("array<string>"))
    return F.when(is_licence | text.rlike(RIGHTS), F.array_distinct(F.concat(sentences, lines, whole)))


def template_weights(templates: DataFrame, size: int) -> DataFrame:
    """(term, idf, uses): each term's weight, and its share of every template that has it as (licence, template, weight)."""
    numbered = templates.select("licence", F.xxhash64("licence", "text").alias("template"), F.explode(_terms(F.col("text"))).alias("term"))
    counts = numbered.groupBy("template", "licence", "term").agg(F.count("*").alias("tf"))
    idf = counts.groupBy("term").agg((1 + F.log((1 + size) / (1 + F.count("*")))).alias("idf"))
    weighted = counts.join(idf, "term").withColumn("w", F.col("tf") * F.col("idf"))
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    share = F.struct("licence", "template", (F.col("w") / F.col("norm")).alias("weight"))
    return weighted.join(norms, "template").groupBy("term", "idf").agg(F.collect_list(share).alias("uses"))


def own_licences(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """(row_no, licence, similarity): the best template of each row's passages, if it is similar enough.

    ``templates`` has the columns licence and text; an empty licence stands for wordings that name none.
    """
    templates = templates.select("licence", "text").distinct()
    size = templates.count()
    weights = cut_lineage(template_weights(templates, size))
    counts = (
        passages.select("row_no", F.posexplode("passages").alias("passage", "text"))
        .select("row_no", "passage", F.explode(_terms(F.col("text"))).alias("term"))
        .groupBy("row_no", "passage", "term")
        .agg(F.count("*").alias("tf"))
    )
    weighted = counts.join(F.broadcast(weights), "term", "left").withColumn("w", F.col("tf") * F.coalesce("idf", F.lit(1 + log(1 + size))))
    # The row without a licence sums up the passage's own length.
    own = F.struct(F.lit(None).cast("string").alias("licence"), F.lit(0).cast("long").alias("template"), F.col("w").alias("weight"))
    uses = F.coalesce("uses", F.expr("CAST(array() AS array<struct<licence:string,template:bigint,weight:double>>)"))
    dots = (
        weighted.select("row_no", "passage", "w", F.inline(F.concat(F.array(own), uses)))
        .groupBy("row_no", "passage", "template", "licence")
        .agg(F.sum(F.col("w") * F.col("weight")).alias("dot"))
    )
    best = dots.groupBy("row_no", "passage").agg(
        F.max(F.when(F.col("licence").isNull(), F.sqrt("dot"))).alias("norm"),
        F.min(F.when(F.col("licence").isNotNull(), F.struct((-F.col("dot")).alias("low"), "licence"))).alias("best"),
    )
    cosine = F.least(F.lit(1.0), -F.col("best.low") / F.col("norm"))
    similar = best.select("row_no", F.col("best.licence").alias("licence"), cosine.alias("similarity")).where((F.col("similarity") >= SIMILAR) & (F.col("licence") != ""))
    chosen = similar.groupBy("row_no").agg(F.min(F.struct((-F.col("similarity")).alias("low"), "licence")).alias("best"))
    return chosen.select("row_no", F.col("best.licence").alias("licence"), (-F.col("best.low")).alias("similarity"))


def _directory(path: Column) -> Column:
    """The part of a path before its last slash; empty at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def nearest_licences(directories: DataFrame, licence_files: DataFrame) -> DataFrame:
    """(directory, near): the best licence file, known or not, of the nearest directory that has one, at or above each."""
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    levels = directories.select("directory", F.explode(F.array_distinct(above)).alias("holder"))
    held = licence_files.groupBy(F.col("directory").alias("holder")).agg(F.min(F.struct((-F.coalesce("similarity", F.lit(0.0))).alias("low"), "licence", "path")).alias("best"))
    return levels.join(held, "holder").groupBy("directory").agg(F.max_by("best", F.length("holder")).alias("near"))


def scan_licences(files: DataFrame, templates: DataFrame, path_col: str = "path", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per file: the columns in ``keep``, path, licence, similarity, origin and licence_file.

    ``origin`` is "own" for a licence found in the file, "inherited" for that of
    a directory's ``licence_file``, and null where there is none.
    """
    path, text = F.col(f"`{path_col}`"), F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    is_licence = F.coalesce(F.substring_index(path, "/", -1).rlike(LICENCE_FILE), F.lit(False))
    kept = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in keep]).alias("kept")
    rows = cut_lineage(
        files.select(
            F.monotonically_increasing_id().alias("row_no"), kept, path.alias("path"), _directory(path).alias("directory"),
            is_licence.alias("is_licence"), _passages(text, is_licence).alias("passages"),
        )
    )
    own = cut_lineage(own_licences(rows.where("size(passages) > 0").select("row_no", "passages"), templates))
    licence_files = rows.where("is_licence").join(own, "row_no", "left").select("directory", "path", "licence", "similarity")
    directories = rows.where("directory IS NOT NULL").select("directory").distinct()
    near = nearest_licences(directories, licence_files).where("near.licence IS NOT NULL")
    found = rows.drop("passages", "is_licence").join(own, "row_no", "left").join(near, "directory", "left")
    is_own = F.col("licence").isNotNull()
    return found.select(
        *[F.col(f"kept.`{c}`") for c in keep],
        "path",
        F.coalesce("licence", "near.licence").alias("licence"),
        F.coalesce("similarity", -F.col("near.low")).alias("similarity"),
        F.when(is_own, "own").when(F.col("near").isNotNull(), "inherited").alias("origin"),
        F.when(~is_own, F.col("near.path")).alias("licence_file"),
    )
