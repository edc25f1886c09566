"""URL verdicts from host rules and, where no rule fits, two character models.

URLs that a rule allows or blocks are the examples.  From each kind a smoothed
variable-order Markov model over characters is counted: the chance of a
character after up to three others backs off to shorter contexts.  A URL's score
is the mean log-likelihood difference per character; the threshold lies between
the mean scores of both kinds of examples, weighted by their spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.llm.shared_tables import store

ORDERS = 4  # a character and up to three before it
SMOOTHING = 2.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule for the host, or a parent domain, and path: struct (rule, verdict), or null."""
    fits = []
    for verdict, rule in rules:
        domain, slash, rest = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest),
                           F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"),
                                    F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def _characters(url: Column) -> Column:
    """The URL behind its scheme, lower-cased, with digits as one character, padded at both ends."""
    text = F.regexp_replace(F.lower(F.substring_index(url, "://", -1)), r"[0-9]", "0")
    return F.concat(F.lit("^" * (ORDERS - 1)), text, F.lit("$"))


def _runs(chars: str) -> Column:
    """Every run of a character and the three before it."""
    return F.explode(F.regexp_extract_all(chars, F.lit(f"(?s)(?=(.{{{ORDERS}}}))."), F.lit(1))).alias("run")


def _differences(urls: DataFrame) -> DataFrame:
    """Log-likelihood difference of each character run, as (run, difference).

    ``urls`` has chars and the rules' verdict or null.
    """
    runs = (urls.select("verdict", _runs("chars")).groupBy("run")
            .agg(F.count_if(F.col("verdict") == "allow").cast("double").alias("good"),
                 F.count_if(F.col("verdict") == "block").cast("double").alias("bad")))
    grams = runs
    good = bad = F.lit(1 / 256)
    for order in range(1, ORDERS + 1):
        for name, length in (("gram", order), ("context", order - 1)):
            part = F.substring("run", ORDERS - order + 1, length)
            seen = runs.groupBy(part.alias(f"{name}{order}")).agg(
                F.sum("good").alias(f"good_{name}{order}"), F.sum("bad").alias(f"bad_{name}{order}"))
            grams = grams.join(seen, part == F.col(f"{name}{order}"))
        good = (F.col(f"good_gram{order}") + SMOOTHING * good) / (F.col(f"good_context{order}") + SMOOTHING)
        bad = (F.col(f"bad_gram{order}") + SMOOTHING * bad) / (F.col(f"bad_context{order}") + SMOOTHING)
    return grams.select("run", (F.log(good) - F.log(bad)).alias("difference"))


def _threshold(scores: DataFrame) -> float:
    """Between the examples' mean scores, nearer to the kind that varies less."""
    kinds = {r["verdict"]: r for r in scores.where("fit is not null").groupBy(F.col("fit.verdict").alias("verdict"))
             .agg(F.avg("score").alias("mean"), F.coalesce(F.stddev_pop("score"), F.lit(0.0)).alias("spread")).collect()}
    if len(kinds) < 2:
        return float("inf") if "block" in kinds else float("-inf")
    good, bad = kinds["allow"], kinds["block"]
    return ((good["mean"] * (bad["spread"] + 1e-9) + bad["mean"] * (good["spread"] + 1e-9))
            / (good["spread"] + bad["spread"] + 2e-9))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Verdict for every URL of ``pages`` (page_id, url); ``rules`` are (verdict, "domain/path") pairs.

    Returns page_id, url, host, path, rule (or null), verdict (allow or block)
    and score (mean log-likelihood difference per character, high for URLs like
    the allowed ones).  Null and empty URLs are judged as a text without
    characters.  If the rules fit URLs of one verdict only, that verdict holds
    for all; if they fit none, all are allowed.  Repeated rows give one result.
    """
    host, path = url_parts(F.col("url"))
    urls = (pages.select("page_id", "url", F.xxhash64("url").alias("url_hash"), host.alias("host"), path.alias("path"))
            .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
            .withColumn("chars", _characters(F.coalesce("url", F.lit("")))))
    # The table of differences grows with the variety of URLs; stored, its size tells Spark how to join it.
    differences = store(_differences(urls.select("chars", F.col("fit.verdict").alias("verdict"))))
    # Characters carry a hash of their URL, so long URLs aren't repeated for each.
    means = (urls.select("page_id", "url_hash", _runs("chars")).join(differences, "run")
             .groupBy(F.col("page_id").alias("id"), F.col("url_hash").alias("hash")).agg(F.avg("difference").alias("score")))
    scores = store(urls.select("page_id", "url", "url_hash", "host", "path", "fit").dropDuplicates(["page_id", "url_hash"])
                   .join(means, F.col("page_id").eqNullSafe(F.col("id")) & (F.col("url_hash") == F.col("hash")))
                   .select("page_id", "url", "host", "path", "fit", "score"))
    judged = F.when(F.col("score") >= _threshold(scores), "allow").otherwise("block")
    return scores.select("page_id", "url", "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", judged).alias("verdict"), "score")
