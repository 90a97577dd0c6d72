"""URL filtering: a list of rules, and a classifier for what the rules leave open.

The rules allow or block a host with all its subdomains, below a path.  Other
urls are judged by a logistic regression on hashed character n-grams of host and
path, trained from a small labelled table.  All of it runs in the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAM = 4
FEATURES = 1 << 14
#: Labelled rows that a model is fitted on; more do not change such a small model.
TRAINING_ROWS = 20_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` ("allow" or "block") for a host, its subdomains and paths that
    start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the first ``/``, ``?`` or ``#``, in lower case,
    and what follows up to ``?`` or ``#``.  Both are empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER),
            F.regexp_extract(url, pattern, 2))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null."""
    if not rules:
        return F.lit(None).cast("struct<rule: string, verdict: string>")
    best = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        best = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                     F.lit(rule.verdict).alias("verdict"))).otherwise(best)
    return best


def _ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, each marked with its side; short sides count whole."""
    def of(side: Column, mark: str) -> Column:
        text = F.concat(F.lit("^"), side, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (NGRAM - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(NGRAM))))
    return F.concat(of(host, "h"), of(path, "p"))


class UrlClassifier:
    """Scores urls from labelled ones.

    ``labelled`` has ``url`` and ``blocked`` (boolean); rows with a null label are
    left out, repeated ones count once, and at most ``TRAINING_ROWS`` are used, chosen by hash.  Where all
    labels agree, so does every verdict; without labels every url is allowed.
    """

    def __init__(self, labelled: DataFrame):
        chosen = (labelled.where("blocked is not null").select("url", "blocked").distinct()
                  .orderBy(F.xxhash64("url"), "url", "blocked").limit(TRAINING_ROWS))
        host, path = host_and_path(F.col("url"))
        rows = self._features(chosen.select(
            host.alias("host"), path.alias("path"), F.col("blocked").cast("double").alias("label")))
        rows = rows.select("features", "label").persist()
        kinds = [r[0] for r in rows.select("label").distinct().collect()]  # two at most
        self.constant = max(kinds, default=0.0) if len(kinds) < 2 else None
        self.model = None if len(kinds) < 2 else LogisticRegression(
            regParam=1e-4, maxIter=60, probabilityCol="url_odds").fit(rows)
        rows.unpersist()

    def _features(self, rows: DataFrame) -> DataFrame:
        grams = rows.withColumn("grams", _ngrams(F.col("host"), F.col("path")))
        return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams",
                         outputCol="features").transform(grams).drop("grams")

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with ``host`` and ``path``) and ``p_block``."""
        if self.model is None:
            return rows.withColumn("p_block", F.lit(float(self.constant)))
        scored = self.model.transform(self._features(rows))
        return scored.select(*rows.columns, vector_to_array("url_odds")[1].alias("p_block"))


def judge_urls(pages: DataFrame, rules: list[Rule], classifier: UrlClassifier,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per page: its id, ``host``, ``path``, the ``rule`` that decided (else null), the
    ``verdict`` and the classifier's ``p_block``.

    A null or malformed url has an empty host and path and is left to the classifier;
    repeated pages are judged each."""
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    judged = classifier.score(rows).withColumn(
        "match", matching_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("p_block") > 0.5, "block").otherwise("allow")
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("match.rule").alias("rule"),
                         F.coalesce("match.verdict", own).alias("verdict"), "p_block")
