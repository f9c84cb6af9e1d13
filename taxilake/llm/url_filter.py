"""Judges pages by their URLs: listed rules first, then a trained model.

The model is a logistic regression on hashed character n-grams of host and
path, trained on a small table of labelled URLs.  All of it runs as built-in
expressions and Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.llm.rows import held, released


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")
                  ).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (F.coalesce(host, F.lit("")),
            F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1), F.lit("")))


def longest_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule that fits, or null.

    A rule is a host and the start of a path, such as ``example.com/en/``.  It
    also fits all subdomains of its host.
    """
    fits = None
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        test = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        fits = F.when(test, rule) if fits is None else fits.when(test, rule)
    return F.lit(None).cast("string") if fits is None else fits


def _with_grams(urls: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    """Add ``_grams``: n-grams of the host's names and the path, each marked by its place."""
    host, path = host_and_path("_url")
    parts = urls.withColumn("_host", F.concat(F.lit("^"), host, F.lit("$"))).withColumn(
        "_path", F.concat(path, F.lit("$")))
    grams = [F.expr(f"transform(sequence(1, greatest(length({part}) - {size - 1}, 1)),"
                    f" i -> concat('{part[1]}', substring({part}, i, {size})))")
             for part in ("_host", "_path") for size in sizes]
    return parts.withColumn("_grams", F.concat(*grams)).drop("_host", "_path")


def train(labelled: DataFrame, *, sizes: tuple[int, ...] = (3, 4, 5), buckets: int = 1 << 16,
          regularisation: float = 0.001) -> PipelineModel:
    """Fit the model on ``url`` and ``blocked`` (1 or 0).

    The table is meant to be small; each row counts once.  Rows without a URL
    or a label are left out.
    """
    rows = _with_grams(labelled.where("url is not null and blocked is not null").select(
        F.col("url").alias("_url"), F.col("blocked").cast("double").alias("_label")), sizes)
    hashed = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=buckets, binary=True)
    model = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=regularisation,
                               rawPredictionCol="_raw", probabilityCol="_chance",
                               predictionCol="_blocked", maxIter=50)
    return PipelineModel([hashed, model.fit(hashed.transform(rows))])


def with_verdict(pages: DataFrame, model: PipelineModel, rules: dict[str, str], *,
                 sizes: tuple[int, ...] = (3, 4, 5)) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) by ``url``.

    ``rules`` maps rules to verdicts.  The longest rule that fits decides;
    where none does, the model.  A null URL, or one without ``://``, has an
    empty host and path, and the model judges these.  ``sizes`` must be those
    the model was trained with.  Other columns stay as they are; existing
    columns of the four names are replaced.
    """
    host, path = host_and_path()
    found = held(pages, _url=F.col("url"), host=host, path=path)
    found = found.withColumn("rule", longest_rule(rules, F.col("host"), F.col("path")))
    judged = model.transform(_with_grams(found, sizes))
    listed = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        listed = F.when(F.col("rule") == rule, verdict).otherwise(listed)
    verdict = F.coalesce(listed, F.when(F.col("_blocked") == 1, "block").otherwise("allow"))
    return released(judged, pages.columns, verdict=verdict,
                    **{name: F.col(name) for name in ("host", "path", "rule")})
