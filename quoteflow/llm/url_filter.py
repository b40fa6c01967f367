"""Judge URLs by allow and block rules and, where none fits, by two character language models.

The URLs that rules allow and those that they block each train a Markov model whose order varies: a
character's chance after its three predecessors leans on the shorter contexts as far as the longer
ones are rare.  A URL's score is the mean log ratio of both models over its characters.  A fifth of the
decided URLs is held back from training; the midpoint between the mean scores of their two sides
parts allowed from blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import checkpointed

ORDER = 3
#: Parts that share the URLs of each character sequence, since some sequences are in nearly all URLs.
SPREAD = 32
_PAD = "\x02" * ORDER


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the rules (verdict, ``host/path``) that fits, as struct(rule, verdict); else null.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, _, start = rule.partition("/")
        inside = (host == name) | host.endswith("." + name)
        fits.append(F.when(inside & path.startswith("/" + start), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _gram_ratios(grams: DataFrame) -> DataFrame:
    """(gram, ratio): log P(last character | those before) under the allowed model less the blocked one.

    `grams` has one row per sequence of ORDER+1 characters, with its counts n_allow and n_block.
    """
    sides = ("allow", "block")
    symbols = grams.select(F.right("gram", F.lit(1)).alias("c")).distinct().count() + 1
    found = grams.select("gram", *[F.lit(1.0 / symbols).alias(f"p_{s}") for s in sides])
    for order in range(ORDER + 1):
        tail, context = F.right("gram", F.lit(order + 1)), F.substring("gram", ORDER + 1 - order, order)
        seen = grams.groupBy(tail.alias("tail")).agg(*[F.sum(f"n_{s}").alias(f"t_{s}") for s in sides])
        totals = grams.groupBy(context.alias("context")).agg(
            *[F.sum(f"n_{s}").alias(f"c_{s}") for s in sides], *[F.count_if(F.col(f"n_{s}") > 0).alias(f"k_{s}") for s in sides])
        found = found.join(seen, tail == seen["tail"]).join(totals, context == totals["context"])
        # The more different followers a context has shown, the more a shorter one counts.
        found = found.select("gram", *[((F.col(f"t_{s}") + (F.col(f"k_{s}") + 1) * F.col(f"p_{s}"))
                                        / (F.col(f"c_{s}") + F.col(f"k_{s}") + 1)).alias(f"p_{s}") for s in sides])
    return found.select("gram", (F.log("p_allow") - F.log("p_block")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Per page: page_id, host, path, rule (null if none fits), verdict (allow or block), score.

    `pages` has page_id, which is unique, and url; other columns are ignored.  `score` is null where a
    rule decides.  A URL without characters, or any if one side has no training URLs, scores 0 and is
    allowed.  Counts cover every URL that a rule decides, but for those held back: where crc32 of the URL
    is divisible by 5, so copies of a URL stay together.  If one side has none held back, the training
    URLs set the threshold.
    """
    host, path = split_url(F.col("url"))
    pages = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    pages = checkpointed(pages.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)))
    text = F.concat(F.lit(_PAD), F.lower(F.coalesce("url", F.lit(""))), F.lit("\x03"))
    places = F.sequence(F.lit(1), F.char_length(text) - ORDER)
    held = F.coalesce(F.crc32("url") % 5 == 0, F.lit(False))
    each = pages.select("page_id", F.when(~held, F.col("fit.verdict")).alias("side"), F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)).alias("part"),
                        F.explode(F.transform(places, lambda i: F.substring(text, i, F.lit(ORDER + 1)))).alias("gram"))
    grams = each.groupBy("gram").agg(*[F.count_if(F.coalesce(F.col("side") == s, F.lit(False))).alias(f"n_{s}") for s in ("allow", "block")])
    ratios = _gram_ratios(checkpointed(grams)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)).cast("array<bigint>")))
    scores = each.join(ratios, ["gram", "part"]).groupBy("page_id").agg(F.avg("ratio").alias("score"))
    scored = checkpointed(pages.join(scores, "page_id", "left").withColumn("score", F.coalesce("score", F.lit(0.0))))
    sides = {(s, h): F.avg(F.when((F.col("fit.verdict") == s) & (held if h else ~held), F.col("score"))) for h in (True, False) for s in ("allow", "block")}
    means = dict(zip(sides, scored.agg(*sides.values()).first()))
    known = [(means["allow", h], means["block", h]) for h in (True, False) if None not in (means["allow", h], means["block", h])]
    trained = None not in (means["allow", False], means["block", False])
    middle = sum(known[0]) / 2 if trained else None
    by_score = F.when(F.col("score") >= middle, "allow").otherwise("block") if middle is not None else F.lit("allow")
    return scored.select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", by_score).alias("verdict"),
                         F.when(F.col("fit").isNull(), F.col("score")).alias("score"))
