"""Find licence notices and texts by comparing runs of words with templates: Dice coefficient of word bigrams."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.license_texts import LICENSE_TEXTS
from cabflow.sources.tables import read_table

#: One-line notices by SPDX identifier, as projects print them.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause": "Use of this source code is governed by a BSD 2-Clause license.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}


def _with_pairs(df: DataFrame, text: str) -> DataFrame:
    """Replaces a text by a row for each two neighbouring words, in lower case and without punctuation.

    ``at`` counts them from 0 through the whole text, and ``line_no`` is the line of
    the first word.  Each step is exploded from an array of one, so that it is computed
    once for each row and not again wherever a later expression uses it.
    """
    others = [c for c in df.columns if c != text]
    words = lambda line: F.filter(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    placed = F.flatten(F.transform(F.split(text, "\n"), lambda line, n: F.transform(words(line), lambda w: F.struct(w.alias("word"), n.alias("line_no")))))
    split = df.select(*others, F.explode(F.array(placed)).alias("words")).where(F.size("words") > 1)
    rest = F.size("words") - 1
    pairs = F.zip_with(
        F.slice("words", 1, rest), F.slice("words", 2, rest),
        lambda a, b: F.struct(F.concat(a["word"], F.lit(" "), b["word"]).alias("pair"), a["line_no"].alias("line_no")),
    )
    return split.select(*others, F.posexplode(pairs).alias("at", "p")).select(*others, "at", "p.*")


def telling_pairs(pairs: Sequence[str], least_share: float) -> list[str]:
    """Pairs of which every text with ``least_share`` of them holds at least one: one more than it may lack.

    The longest are chosen, being the rarest.
    """
    may_lack = len(pairs) - math.ceil(least_share * len(pairs) - 1e-9)
    return sorted(pairs, key=lambda p: (-len(p), p))[: may_lack + 1]


def _any_of(pairs: Iterable[str]) -> str:
    """A pattern for any of the pairs, by first letters, so that most words are told apart at once."""
    by_start = [f"{start}(?:{'|'.join(p[2:] for p in some)})" for start, some in groupby(sorted(pairs), lambda p: p[:2])]
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(by_start)})(?![\p{{L}}\p{{N}}])".replace(" ", r"[^\p{L}\p{N}]+")


def _best_run(hits: Column, first: Column, i: Column, size: Column, most: Column) -> Column:
    """The run of words from hit ``i`` on that is most like its template, ending at one of the next hits."""

    def longer(run, hit):
        shared = run["shared"] + F.when(hit["before"] < first["at"], 1).otherwise(0)
        step = F.struct(shared.alias("shared"), (run["hits"] + 1).alias("hits"), run["best"].alias("best"))
        width = hit["at"] - first["at"] + 1 - (step["hits"] - step["shared"])
        found = F.struct((2 * step["shared"] / (size + width)).alias("dice"), step["shared"].alias("shared"), hit["at"].alias("end"), width.alias("width"))
        return F.struct(step["shared"].alias("shared"), step["hits"].alias("hits"), F.greatest(run["best"], found).alias("best"))

    none = F.struct(F.lit(0.0).alias("dice"), F.lit(0).alias("shared"), F.lit(0).alias("end"), F.lit(0).alias("width"))
    start = F.struct(F.lit(0).alias("shared"), F.lit(0).alias("hits"), none.alias("best"))
    within = F.filter(F.slice(hits, i + 1, most), lambda hit: hit["at"] - first["at"] < most)
    best = F.aggregate(within, start, longer, lambda run: run["best"])
    return F.struct(first["at"].alias("start"), first["line_no"].alias("line_no"), best.alias("best"))


def find_licenses(
    docs: DataFrame, notices: Mapping[str, str] | Iterable[tuple[str, str]], least_dice: float = 0.8,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per notice found: document, number from 0 of the line where it begins, notice, Dice.

    Runs of neighbouring words are compared with every notice, within a line or over
    several, and each word begins at most the run with the highest coefficient.  The coefficient is of distinct bigrams, but those foreign to the notice
    count each time.  Two sets of a and b bigrams reach the coefficient d only if the smaller
    holds at least d / (2 - d) of the larger, which limits the length of the runs; the
    best ones begin and end with a bigram of the notice.  By the same bound a run holds
    one of a few telling pairs of its notice; texts without any are never split.

    Of runs that overlap, the one stays that has most bigrams in common after those that
    only one side has are taken off, ties going to the first by name.  Null and empty
    texts have no notices; repeated rows are reported once; notices without two words
    match nothing.  The notices are a fixed list, so their bigrams are broadcast.
    """
    spark = docs.sparkSession
    near = least_dice / (2 - least_dice)
    listed = [(i, *n) for i, n in enumerate(notices.items() if isinstance(notices, Mapping) else notices)]
    bodies = spark.createDataFrame(listed, "number int, notice string, body string")
    known = [(r.number, r.notice, r.pairs) for r in _with_pairs(bodies, "body").groupBy("number", "notice").agg(F.collect_set("pair").alias("pairs")).collect()]
    templates = spark.createDataFrame(known, "number int, notice string, pairs array<string>").select(
        "number", "notice", F.size("pairs").alias("size"), F.explode("pairs").alias("pair")
    )
    telling = _any_of({p for _, _, pairs in known for p in telling_pairs(pairs, near)})
    texts = docs.where(F.lower(text_col).rlike(telling)).select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")
    )
    text, template = ["doc_id", "text_key"], ["doc_id", "text_key", "number", "notice", "size"]
    hits = _with_pairs(texts, "text").join(F.broadcast(templates), "pair").distinct()
    before = F.coalesce(F.lag("at").over(Window.partitionBy(*template, "pair").orderBy("at")), F.lit(-1))
    need, most = F.ceil(near * F.col("size") - 1e-9).cast("int"), F.floor(F.col("size") / near + 1e-9).cast("int")
    gathered = (
        hits.withColumn("before", before).groupBy(*template)
        .agg(F.sort_array(F.collect_list(F.struct("at", "line_no", "before"))).alias("hits"), F.count_if(F.col("before") < 0).alias("distinct"))
        .where(F.col("distinct") >= need).withColumns({"need": need, "most": 2 * most})
    )
    all_hits = F.col("hits")
    full = lambda first, i: F.coalesce(F.get(all_hits, i + F.col("need") - 1)["at"] - first["at"] < F.col("most"), F.lit(False))
    runs = F.transform(all_hits, lambda first, i: F.when(full(first, i), _best_run(all_hits, first, i, F.col("size"), F.col("most"))))
    found = (
        gathered.select(*template, F.explode(runs).alias("run")).select(*template, "run.start", "run.line_no", "run.best.*")
        .where(F.col("dice") >= least_dice)
        .withColumn("loss", F.col("size") + F.col("width") - 3 * F.col("shared"))
    )
    in_order = Window.partitionBy(*text).orderBy("start", "end")
    apart = F.coalesce(F.col("start") > F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    clusters = found.withColumn("apart", apart.cast("int")).withColumn("cluster", F.sum("apart").over(in_order.rangeBetween(Window.unboundedPreceding, 0)))
    ranked = F.sort_array(F.collect_list(F.struct("loss", "notice", "start", "end", "line_no", "dice")))
    overlaps = lambda a, b: (a["start"] <= b["end"]) & (b["start"] <= a["end"])
    kept = lambda runs: F.aggregate(
        runs, F.slice(runs, 1, 0), lambda best, run: F.when(F.exists(best, lambda b: overlaps(b, run)), best).otherwise(F.array_append(best, run))
    )
    return (
        clusters.groupBy(*text, "cluster").agg(ranked.alias("runs")).select("doc_id", F.explode(kept(F.col("runs"))).alias("run"))
        .select("doc_id", "run.line_no", "run.notice", "run.dice")
    )


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and texts in all documents."""
    return find_licenses(read_table(spark, tables_dir, "documents"), [*NOTICES.items(), *LICENSE_TEXTS])
