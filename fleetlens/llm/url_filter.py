"""Accept or reject URLs by rules, and by character language models where no rule fits.

The URLs that rules accept and those they reject train one model each: the
chance of a character after the three before it, smoothed with shorter
contexts. What the rule itself matched is left out, as all URLs of its side
share it and none of those to be judged has it. A URL without a rule is judged
by the difference of the two mean log likelihoods. The threshold is the one with
the fewest errors on labelled URLs that trained neither model. Rules look at
host and path, the models at the whole URL. All work is done by SQL functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import new_work_dir

ORDER = 4  # characters in a gram: three of context and the one predicted
SMOOTHING = 2.0  # weight of the shorter context, in observations
ALPHABET = 256.0
FOLDS = 5  # one fold of the labelled URLs calibrates the threshold
STEP = 0.02  # resolution of the threshold

ALLOW, BLOCK = "allow", "block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty for null and where no ``://`` is."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; nulls if none does.

    A rule such as ``example.com/en/`` fits its host and all subdomains where
    the path starts with its path. Of equally long ones the first by name wins.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for side, rule in sorted(rules, key=lambda r: (len(r[1]), [-ord(c) for c in r[1]])):
        at = rule.index("/")
        fits = ((host == rule[:at]) | host.endswith("." + rule[:at])) & path.startswith(rule[at:])
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, side).otherwise(verdict)
    return name, verdict


def without_rule(url: Column, host: Column, rule: Column) -> Column:
    """The URL without the end of its host and the start of its path that the rule matched; whole where there is no rule."""
    at = F.instr(url, "://") + 3 + F.length(host) - F.length(F.substring_index(rule, "/", 1))
    return F.coalesce(F.concat(url.substr(F.lit(1), at - 1), url.substr(at + F.length(rule), F.length(url))), url)


def grams(text: Column) -> Column:
    """Every character of the text with the ``ORDER - 1`` before it; line feeds stand for those before the start."""
    padded = F.concat(F.lit("\n" * (ORDER - 1)), text, F.lit("\r"))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{ORDER}}}))"), F.lit(1))


def gram_scores(counted: DataFrame) -> DataFrame:
    """Log-likelihood difference (accepted minus rejected) of each ``gram`` from its counts ``allow`` and ``block``.

    The estimate for a context of k characters mixes its own counts with the
    estimate for the last k-1 of them.
    """
    out = counted.select("gram")
    chance = {side: F.lit(1 / ALPHABET) for side in (ALLOW, BLOCK)}
    for k in range(1, ORDER + 1):
        ending, context = F.right("gram", F.lit(k)), F.col("gram").substr(ORDER - k + 1, k - 1)
        seen = counted.groupBy(ending.alias(f"e{k}")).agg(*(F.sum(s).alias(f"{s}{k}") for s in chance))
        out = out.withColumn(f"e{k}", ending).join(seen, f"e{k}")
        if k == 1:  # no context: all characters count
            total = {s: counted.select(F.sum(s)).scalar() for s in chance}
        else:
            sums = counted.groupBy(context.alias(f"c{k}")).agg(*(F.sum(s).alias(f"{s}_all{k}") for s in chance))
            out, total = out.withColumn(f"c{k}", context).join(sums, f"c{k}"), {s: F.col(f"{s}_all{k}") for s in chance}
        for s in chance:
            out = out.withColumn(f"p_{s}{k}", (F.col(f"{s}{k}") + SMOOTHING * chance[s]) / (total[s] + SMOOTHING))
            chance[s] = F.col(f"p_{s}{k}")
    return out.select("gram", (F.log(chance[ALLOW]) - F.log(chance[BLOCK])).alias("score"))


def best_threshold(scored: DataFrame) -> Column:
    """The ``score`` under which labelled URLs are rejected with the smallest sum of both sides' error rates.

    Null if a side has no URL. Scores are counted in steps first, so what is
    sorted does not grow with the URLs. In a gap between scores the middle is taken.
    """
    counts = scored.groupBy(F.floor(F.col("score") / STEP).alias("step")).agg(
        *(F.count_if(F.col("_side") == s).alias(s) for s in (ALLOW, BLOCK)))
    below, everything = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    share = {s: F.try_divide(F.coalesce(F.sum(s).over(below), F.lit(0)), F.sum(s).over(everything)) for s in (ALLOW, BLOCK)}
    middle = (F.coalesce(F.lag("step").over(Window.orderBy("step")) + 1, F.col("step")) + F.col("step")) * (STEP / 2)
    cuts = counts.select(middle.alias("cut"), (share[ALLOW] + 1 - share[BLOCK]).alias("errors"))
    return cuts.select(F.min_by("cut", "errors")).scalar()


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per row of ``pages``: key, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    The verdict is the rule's, else that of the models: ``allow`` if the mean
    score per character reaches the threshold. With so few labelled URLs that
    the fold for calibration, or the rest, lacks a side, all of them train and
    calibrate. Where the rules accept or reject no URL at all there is nothing
    to learn from, and the rest is allowed.
    Null and empty URLs are judged like any other; equal URLs alike.
    """
    host, path = host_and_path(F.col(url))
    parsed = pages.select(F.col(key), host.alias("host"), path.alias("path"), F.coalesce(F.col(url), F.lit("")).alias("_text"))
    rule, verdict = fitting_rule(rules, F.col("host"), F.col("path"))
    judged = parsed.withColumns({"rule": rule, "_side": verdict, "_url": F.unhex(F.md5("_text"))})
    path = new_work_dir(pages.sparkSession, "url-models")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return frame.sparkSession.read.parquet(f"{path}/{name}")

    # Rows per character carry a digest, not the URL, which may be long.
    own = without_rule(F.col("_text"), F.col("host"), F.col("rule"))
    texts = stored(judged.groupBy("_url").agg(F.min("_side").alias("_side"), F.first(own).alias("_own")), "texts")
    fold = F.pmod(F.xxhash64("_url"), F.lit(FOLDS)) == 0
    # Both sides in the fold and in the rest make four combinations.
    split = texts.where("_side is not null").select(F.count_distinct("_side", fold) == 4).scalar()
    each = texts.select("_url", "_side", (fold & split).alias("_held"), F.explode(grams(F.col("_own"))).alias("gram"))
    trains = lambda side: F.sum(F.when((F.col("_side") == side) & ~F.col("_held"), 1).otherwise(0)).alias(side)
    counted = stored(each.groupBy("gram").agg(trains(ALLOW), trains(BLOCK)), "grams")
    scores = stored(gram_scores(counted), "scores")
    # A URL's repeated grams and its length are settled by the mean.
    scored = stored(each.join(scores, "gram").groupBy("_url", "_side", "_held").agg(F.avg("score").alias("score")), "urls")
    threshold = best_threshold(scored.where(F.col("_side").isNotNull() & (F.col("_held") | ~split)))
    own = scored.withColumn("_model", F.when(F.col("score") < threshold, BLOCK).otherwise(ALLOW)).select("_url", "score", "_model")
    return judged.join(own, "_url").select(key, "host", "path", "rule", F.coalesce("_side", "_model").alias("verdict"), "score")
