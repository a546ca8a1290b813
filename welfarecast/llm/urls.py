"""Filtering of URLs by rules and by a character language model.

URLs that a rule decides teach two models, one of the accepted and one of the rejected. In
each, the chance of a character follows from the characters before it: counts after the
longest context are smoothed with the chance after the next shorter one, down to even
chances. A URL that no rule fits is judged by the difference of its mean log-likelihoods
under both, against the limit that best parts the URLs with known verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welfarecast.llm.common import small, stored, table

CONTEXT = 4
SMOOTHING = 2.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host, beginning of the path, verdict.
RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add host, in lower case, and path; both are empty without ``://`` or for null."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    pages = pages.withColumn("_rest", F.coalesce(rest, F.lit("")))
    pages = pages.withColumn("_host", F.regexp_extract("_rest", r"^[^/?#]*", 0))
    path = F.regexp_extract(F.expr("substring(_rest, length(_host) + 1)"), r"^[^?#]*", 0)
    return pages.withColumn("path", path).withColumn("host", F.translate("_host", UPPER, LOWER)).drop("_rest", "_host")


def rule_for(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits host and path, as a struct of length, rule and verdict."""
    fitting = [F.when(((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path),
                      F.struct(F.lit(len(host + path)).alias("length"), F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
               for host, path, verdict in rules]
    return F.greatest(*fitting, F.lit(None))


def _grams(urls: DataFrame) -> DataFrame:
    """Each character of a URL with the characters before it; the end is one too."""
    text = F.concat(F.lit("\x02" * CONTEXT), "host", "path", F.lit("\x03"))
    return (urls.withColumn("_text", text).withColumn("_at", F.explode(F.expr(f"sequence(1, length(_text) - {CONTEXT})")))
            .withColumn("gram", F.expr(f"substring(_text, _at, {CONTEXT + 1})")).drop("_text", "_at"))


def _likelihoods(grams: DataFrame, known: DataFrame) -> DataFrame:
    """The log-likelihood ratio of every gram, from the counts of those with a verdict."""
    counts = stored(known.groupBy("gram").agg(F.count_if(F.col("known") == "allow").alias("good"), F.count_if(F.col("known") == "block").alias("bad")), "grams")
    good = bad = F.lit(1 / 256)
    for length in range(CONTEXT + 1):
        after, before = f"gram{length}", f"context{length}"
        own = counts.groupBy(F.expr(f"right(gram, {length + 1})").alias(after)).agg(F.sum("good").alias(f"g{length}"), F.sum("bad").alias(f"b{length}"))
        context = counts.groupBy(F.expr(f"substring(gram, {CONTEXT + 1 - length}, {length})").alias(before)).agg(F.sum("good").alias(f"gc{length}"), F.sum("bad").alias(f"bc{length}"))
        grams = (grams.withColumn(after, F.expr(f"right(gram, {length + 1})")).withColumn(before, F.expr(f"substring(gram, {CONTEXT + 1 - length}, {length})"))
                 .join(own, after, "left").join(context, before, "left").drop(after, before))
        chance = [(F.coalesce(F.col(f"{k}{length}"), F.lit(0)) + SMOOTHING * shorter) / (F.coalesce(F.col(f"{k}c{length}"), F.lit(0)) + SMOOTHING)
                  for k, shorter in (("g", good), ("b", bad))]
        grams = grams.withColumns({f"good{length}": chance[0], f"bad{length}": chance[1]})
        good, bad = F.col(f"good{length}"), F.col(f"bad{length}")
    return grams.select("gram", (F.log(good) - F.log(bad)).alias("ratio"))


def _limit(scored: DataFrame) -> float:
    """The score from which on accepting errs least, both verdicts weighing the same."""
    bins = scored.where("known is not null").groupBy(F.round("score", 2).alias("bin")).agg(
        F.count_if(F.col("known") == "allow").alias("good"), F.count_if(F.col("known") == "block").alias("bad"))
    below, all_ = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    lost = F.coalesce(F.sum("good").over(below), F.lit(0)) / F.greatest(F.sum("good").over(all_), F.lit(1))
    caught = F.coalesce(F.sum("bad").over(below), F.lit(0)) / F.greatest(F.sum("bad").over(all_), F.lit(1))
    best = bins.select("bin", (lost - caught).alias("errors")).orderBy("errors", "bin").first()
    return best["bin"] - 0.005 if best else 0.0


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Return page_id, host, path, rule, verdict and score for every page.

    The verdict is that of the longest fitting rule; without one, the model decides, and
    ``score`` is its length-normalised log-likelihood difference. Null URLs have an empty
    host and path and are judged like others. Equal URLs get equal verdicts. ``pages``
    needs page_id and url; other columns are ignored.
    """
    urls = with_host_and_path(pages.select("page_id", "url")).withColumn("_rule", rule_for(rules))
    urls = stored(urls.select("page_id", "host", "path", "_rule.rule", F.col("_rule.verdict").alias("known")), "urls")
    grams = _grams(urls)
    ratios = stored(_likelihoods(grams.select("gram").distinct(), grams.where("known is not null")), "ratios")
    scores = grams.select("page_id", "gram").join(small(ratios), "gram").groupBy("page_id").agg(F.avg("ratio").alias("score"))
    scored = stored(urls.join(scores, "page_id"), "scores")
    verdict = F.coalesce("known", F.when(F.col("score") >= _limit(scored), "allow").otherwise("block"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def url_filter_table(spark: SparkSession, root: str) -> DataFrame:
    """A verdict on the URL of every page."""
    return filter_urls(table(spark, root, "pages"), RULES)
