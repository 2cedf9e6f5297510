"""Allowing or blocking pages by their address.

Rules decide first.  Addresses that no rule fits are judged by a logistic
regression on hashed character n-grams of host and path, learned from a small
table of labelled addresses.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14
LETTERS = 4  # characters in an n-gram

#: (verdict, rule): a rule is a host and the start of a path.
Rules = Sequence[tuple[str, str]]
RULES: Rules = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
)


def parsed(urls: DataFrame) -> DataFrame:
    """Adds ``host`` and ``path``; both are empty without a ``://``.

    The host ends at the first ``/``, ``?`` or ``#`` and has its letters A-Z in
    lower case; the path ends at the first ``?`` or ``#``.
    """
    start = F.coalesce(F.locate("://", F.col("url")), F.lit(0))
    rest = F.when(start > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return urls.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def matched_rule(rules: Rules) -> Column:
    """Struct of the longest fitting ``rule`` and its ``verdict``, or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _with_ngrams(rows: DataFrame) -> DataFrame:
    text = F.concat(F.lit("^"), "host", F.lit(" "), "path", F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.length("_text") - LETTERS + 1, F.lit(1)))
    return rows.withColumn("_text", text).withColumn("_ngrams", F.transform(starts, lambda at: F.substring("_text", at, LETTERS)))


def fit_url_model(labelled: DataFrame) -> PipelineModel | None:
    """Learn from ``url`` and ``verdict`` (``allow`` or ``block``); None without both verdicts."""
    rows = _with_ngrams(parsed(labelled.where("verdict in ('allow', 'block')"))).withColumn("_label", (F.col("verdict") == "block").cast("double")).persist()
    if rows.select("verdict").distinct().count() < 2:
        return None
    counted = HashingTF(inputCol="_ngrams", outputCol="_features", numFeatures=FEATURES, binary=True)
    model = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_chance", rawPredictionCol="_raw", predictionCol="_class", regParam=0.001, maxIter=30)
    return Pipeline(stages=[counted, model]).fit(rows)


def judged(pages: DataFrame, model: PipelineModel | None, rules: Rules = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_chance`` of every page.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.
    ``rule`` is null where the model decides, which blocks from a chance of one
    half on.  Without a model, and for addresses without a host, it allows.
    """
    rows = parsed(pages.select("page_id", "url")).withColumn("_rule", matched_rule(rules))
    if model is None:
        rows = rows.withColumn("block_chance", F.lit(0.0))
    else:
        rows = model.transform(_with_ngrams(rows)).withColumn("block_chance", F.when(F.col("host") == "", 0.0).otherwise(vector_to_array("_chance")[1]))
    verdict = F.coalesce("_rule.verdict", F.when(F.col("block_chance") >= 0.5, "block").otherwise("allow"))
    return rows.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"), "block_chance")
