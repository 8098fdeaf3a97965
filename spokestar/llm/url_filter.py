"""Judge URLs by host and path rules, and by a classifier where no rule fits.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled URLs that a classifier learns from at most.
MAX_LABELLED = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host and its subdomains below a path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        """Whether the rule fits the columns ``host`` and ``path``."""
        host = F.col("host")
        return ((host == self.host) | host.endswith("." + self.host)) & F.col("path").startswith(self.path)


RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def longest_rule(rules: tuple[UrlRule, ...]) -> Column:
    """Struct ``name, verdict`` of the longest rule that fits, else NULL."""
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name))
    return F.coalesce(F.lit(None), *(F.when(r.fits(), F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")))
                                     for r in ordered))


def with_grams(urls: DataFrame, n: int = 4) -> DataFrame:
    """Add ``grams``: character n-grams of host and path, told apart by a first letter."""
    def grams(kind: str, text: str) -> Column:
        padded = f"concat('^', {text}, '$')"
        return F.expr(f"transform(sequence(1, greatest(1, length({padded}) - {n - 1})), "
                      f"i -> concat('{kind}', substring({padded}, i, {n})))")
    return urls.withColumn("grams", F.concat(grams("h", "host"), grams("p", "path")))


def train(labelled: DataFrame, max_labelled: int = MAX_LABELLED, dimensions: int = 4096) -> PipelineModel | None:
    """Fit the classifier on ``host, path, verdict``; None unless both verdicts occur.

    Larger tables are cut to ``max_labelled`` distinct URLs, drawn by hash.
    """
    sample = (labelled.select("host", "path", (F.col("verdict") == "block").cast("double").alias("label")).distinct()
              .orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(max_labelled))
    sample = sample.cache()
    try:
        if sample.select("label").distinct().count() < 2:
            return None
        return Pipeline(stages=[
            HashingTF(inputCol="grams", outputCol="features", numFeatures=dimensions),
            LogisticRegression(maxIter=25, regParam=1e-3),
        ]).fit(with_grams(sample))
    finally:
        sample.unpersist()


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """A verdict for every page: ``page_id, host, path, rule, verdict, block_score``.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored.  The
    longest fitting rule decides and is named in ``rule``.  Other URLs are
    blocked if the classifier finds that likelier than not.  It learns from
    ``labelled`` (``host, path, verdict``), or else from the URLs that rules
    decide; if these don't show both verdicts, every other URL is allowed.

    NULL URLs and those without ``://`` have an empty host and path.  Repeated
    rows are judged alike, one result each; an empty table gives an empty
    result.
    """
    host, path = host_and_path(F.col("url"))
    urls = (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("decided", longest_rule(rules)))
    model = train(labelled if labelled is not None else
                  urls.where("decided IS NOT NULL").select("host", "path", "decided.verdict"))
    if model is None:
        scored = urls.withColumn("block_score", F.lit(0.0))
    else:
        scored = model.transform(with_grams(urls)).withColumn("block_score", vector_to_array("probability")[1])
    guess = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("decided.name").alias("rule"),
                         F.coalesce("decided.verdict", guess).alias("verdict"), "block_score")
