"""Judge web pages by their addresses: rules first, and the company a host keeps for the rest.

Rules allow or block a host with its subdomains, from a path on.  Pages that no rule
fits are judged by their host's place in the link graph.  Trust starts at hosts with
allowed pages and follows links (who is linked from good hosts is good); distrust starts
at hosts with blocked pages and runs against the links (who links to bad hosts is
bad).  Both are personalised PageRanks, in units of pages, and a host whose distrust
exceeds its trust is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.session import run_folder
from cabflow.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: The host of a link that names one, quoted or not.
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""

RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``src``, ``dst`` and the number of pages of ``src`` that link to the other host ``dst``."""
    hosts = F.array_distinct(F.transform(F.regexp_extract_all(html_col, F.lit(LINK), 1), lambda h: F.translate(h, UPPER, LOWER)))
    links = pages.select(host_of(F.col(url_col)).alias("src"), F.explode(hosts).alias("dst"))
    return links.where("src != '' and src != dst").groupBy("src", "dst").agg(F.count("*").alias("n_pages"))


def spread(seeds: DataFrame, links: DataFrame, damping: float = 0.75, rest: float = 0.02) -> DataFrame:
    """Personalised PageRank of every kind of seed: ``kind``, ``host`` and ``score``.

    ``seeds`` give a ``mass`` per kind and host; ``links`` lead from ``src`` to ``dst``
    for one kind, each with its part of what ``src`` passes on (``share``).  A host keeps
    ``1 - damping`` of what reaches it and passes the rest on; the rounds end when no more than
    ``rest`` of all mass still moves.  Mass at hosts without links is lost, for which no
    score of the same kind gains on another.  Each round is written and read again.
    """
    spark, folder = seeds.sparkSession, run_folder(seeds.sparkSession, "link-ranks")
    moving, number, start = seeds.select("kind", "host", "mass"), 0, None
    while True:
        moving.write.parquet(f"{folder}/round={number}")
        moving = spark.read.parquet(f"{folder}/round={number}")
        left = moving.agg(F.sum("mass")).first()[0] or 0.0
        start = left if start is None else start
        if left <= rest * start:
            break
        sent = moving.join(links, (moving.host == links.src) & (moving.kind == links.kind))
        moving = sent.groupBy(moving.kind, F.col("dst").alias("host")).agg((damping * F.sum(F.col("mass") * F.col("share"))).alias("mass"))
        number += 1
    return spark.read.parquet(folder).groupBy("kind", "host").agg(((1 - damping) * F.sum("mass")).alias("score"))


def _fitting_rules(hosts: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``host`` and the rules of it and its parent domains, the most special first."""
    parsed = [(rule.partition("/")[0].translate(str.maketrans(UPPER, LOWER)), "/" + rule.partition("/")[2], rule, verdict) for verdict, rule in rules]
    known = hosts.sparkSession.createDataFrame(parsed, "domain string, path string, rule string, verdict string")
    labels = F.split("host", r"\.")
    longest = max((domain.count(".") for domain, *_ in parsed), default=0)
    domains = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - longest), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    found = hosts.select("host", F.explode(F.array_distinct(domains)).alias("domain")).join(known, "domain")
    rule = F.struct((-F.length("rule")).alias("order"), (-F.length("domain")).alias("then"), (F.col("verdict") != "block").alias("last"), "path", "rule", "verdict")
    return found.groupBy("host").agg(F.array_sort(F.collect_list(rule)).alias("rules"))


def judge_pages(
    pages: DataFrame, rules: Sequence[tuple[str, str]], tolerance: float = 1.0,
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that decides (or null), ``verdict``, and the host's ``trust`` and ``distrust``.

    ``rules`` are pairs of a verdict (``allow`` or ``block``) and a host with a path, like
    ``example.org/en/``.  The longest rule that fits wins, then the one for the longer host, then
    a block.  Without a fitting rule a page is blocked if its host's distrust exceeds
    ``tolerance`` times its trust; an unknown host is allowed.

    Every row has a result, repeated ones each.  A null address, or one without ``://``, has
    an empty host and path and is allowed.  Null pages have no links; other columns are
    ignored; no rows give no rows.
    """
    spark, folder = pages.sparkSession, run_folder(pages.sparkSession, "url-filter")
    parts = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    fitting = _fitting_rules(parts.select("host").distinct(), rules).withColumnRenamed("host", "of_host")
    decided = F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"]))
    decided = F.get(decided, F.lit(0))
    parts.join(fitting, F.col("host") == F.col("of_host"), "left").select(
        "page_id", "host", "path", decided["rule"].alias("rule"), decided["verdict"].alias("ruled")
    ).write.parquet(f"{folder}/ruled")
    ruled = spark.read.parquet(f"{folder}/ruled")
    host_links(pages, url_col, html_col).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    seeds = ruled.where("ruled is not null").groupBy(F.col("ruled").alias("kind"), "host").agg(F.count("*").cast("double").alias("mass"))
    ways = links.select(F.lit("allow").alias("kind"), "src", "dst", "n_pages").unionByName(
        links.select(F.lit("block").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "n_pages")
    )
    total = ways.groupBy("kind", "src").agg(F.sum("n_pages").alias("all_pages"))
    ways = ways.join(total, ["kind", "src"]).select("kind", "src", "dst", (F.col("n_pages") / F.col("all_pages")).alias("share"))
    score = F.coalesce(F.sum(F.when(F.col("kind") == "allow", F.col("score"))), F.lit(0.0))
    against = F.coalesce(F.sum(F.when(F.col("kind") == "block", F.col("score"))), F.lit(0.0))
    hosts = spread(seeds, ways).groupBy(F.col("host").alias("of_host")).agg(score.alias("trust"), against.alias("distrust"))
    kept_company = F.when(F.col("distrust") > tolerance * F.col("trust"), "block").otherwise("allow")
    return ruled.join(hosts, F.col("host") == F.col("of_host"), "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", kept_company).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on all pages under the standing rules."""
    return judge_pages(read_table(spark, tables_dir, "pages"), RULES)
