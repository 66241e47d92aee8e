"""Accept or reject URLs by rules, and where none fits by how alike they look to URLs that rules decide.

Two character models of variable order, one of accepted and one of rejected
URLs, rate each character by the four before it. Every order is smoothed with
the next lower one by its number of different continuations. A URL's score is
its mean log-likelihood difference per character.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.tables import read_table, written
from barlytics.session import run_folder

#: (verdict, host and path): fits the host and its subdomains if the path begins alike.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Characters that predict the next one.
ORDER = 4
#: Each character's share at order -1, as one of so many.
ALPHABET = 256
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for a null or without ``://``."""
    scheme = F.instr(url, "://")
    rest = F.when(scheme > 0, F.substr(F.col(url), scheme + 3)).otherwise("")
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Sequence[tuple[str, str]], host: str = "host", path: str = "path") -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; nulls if none does."""

    def fits(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return ((F.col(host) == name) | F.col(host).endswith(f".{name}")) & F.col(path).startswith(f"/{start}")

    ordered = sorted(rules, key=lambda r: -len(r[1]))
    none = F.lit(None).cast("string")
    return (
        F.coalesce(none, *(F.when(fits(r), r) for _, r in ordered)),
        F.coalesce(none, *(F.when(fits(r), v) for v, r in ordered)),
    )


def character_model(grams: DataFrame) -> DataFrame:
    """Log-likelihood difference of each gram's last character.

    ``grams`` has distinct strings of ORDER + 1 characters and how often accepted
    and rejected URLs hold them.
    """
    lower = None
    for order in range(ORDER + 1):
        counts = grams.groupBy(F.expr(f"right(gram, {order + 1})").alias("gram")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        counts = counts.withColumn("context", F.expr(f"left(gram, {order})"))
        contexts = counts.groupBy("context").agg(
            *(F.sum(c).alias(f"{c}_all") for c in ("allow", "block")), *(F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("allow", "block"))
        )
        known = counts.join(contexts, "context")
        if lower is None:
            known = known.withColumns({f"{c}_below": F.lit(1 / ALPHABET) for c in ("allow", "block")})
        else:
            known = known.withColumn("tail", F.expr(f"right(gram, {order})")).join(lower, "tail")
        chance = {
            c: F.when(F.col(f"{c}_all") > 0, (F.col(c) + F.col(f"{c}_kinds") * F.col(f"{c}_below")) / (F.col(f"{c}_all") + F.col(f"{c}_kinds"))).otherwise(F.col(f"{c}_below"))
            for c in ("allow", "block")
        }
        lower = known.select(F.col("gram").alias("tail"), *(chance[c].alias(f"{c}_below") for c in chance))
    return lower.select(F.col("tail").alias("gram"), (F.ln("allow_below") - F.ln("block_below")).alias("difference"))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Verdict on every page: page_id, host, path, rule, verdict (allow or block) and score.

    The dividing score lies between the means of accepted and rejected URLs, by
    their spread. URLs that are null or without ``://`` are blocked; if the rules
    accept or reject none, all others are allowed. Each row gives a row; equal
    URLs are learned from once.
    """
    folder = run_folder(spark, "url-filter")
    host, path = host_and_path()
    rule, verdict = matching_rule(rules)
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumns({"rule": rule, "by_rule": verdict})
    urls = judged.where("host != '' or path != ''").select("url", "by_rule").distinct()
    # Each URL is read from behind its scheme, after ORDER start marks.
    padded = F.concat(F.lit("\x02" * ORDER), F.translate(F.substr(F.col("url"), F.instr("url", "://") + 3), UPPER, LOWER), F.lit("\x03"))
    places = F.sequence(F.lit(1), F.length("padded") - ORDER)
    grams = urls.withColumn("padded", padded).select(
        "url", "by_rule", F.explode(F.transform(places, lambda i: F.substr(F.col("padded"), i, F.lit(ORDER + 1)))).alias("gram")
    )
    known = grams.groupBy("gram").agg(*(F.count_if(F.col("by_rule") == v).alias(v) for v in ("allow", "block")))
    model = character_model(written(spark, known, f"{folder}/grams"))
    scores = grams.join(model, "gram").groupBy("url", "by_rule").agg(F.avg("difference").alias("score"))
    scores = written(spark, scores, f"{folder}/scores")

    classes = {r.by_rule: r for r in scores.where("by_rule is not null").groupBy("by_rule").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    if len(classes) == 2:
        a, b = classes["allow"], classes["block"]
        share = (a.spread + 1e-9) / (a.spread + b.spread + 2e-9)
        accepted = F.col("score") >= a.mean + share * (b.mean - a.mean)
    else:
        accepted = F.col("score").isNotNull()
    by_score = F.when(accepted, "allow").otherwise("block")
    return judged.join(scores.select("url", "score"), "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", by_score).alias("verdict"), "score"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every URL of the ``pages`` table."""
    return judge_urls(spark, read_table(spark, folder, "pages"))
