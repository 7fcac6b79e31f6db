"""URL filters: given host and path rules, and rules mined from labelled pages."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BAD = "label=bad"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) after the first ://, and the path up to ? or #. Both empty without ://."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit("")) for group in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def given_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule (`host/path`) that fits, and its verdict; NULL where none does."""
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        rule_host, _, rule_path = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rule_path)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def url_tokens(url: Column) -> Column:
    """What rules can speak of: each label of the host with its place from the end, path words, query keys."""
    host, path = host_and_path(url)
    labels = F.transform(F.reverse(F.split(host, r"\.")), lambda label, i: F.concat(F.lit("host"), i.cast("string"), F.lit("="), label))
    words = F.transform(F.split(F.translate(path, UPPER, LOWER), r"[^\p{L}]+"), lambda word: F.concat(F.lit("path="), word))
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    keys = F.transform(F.split(query, "&"), lambda pair: F.concat(F.lit("query="), F.substring_index(pair, "=", 1)))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, words, keys), lambda token: ~token.endswith("="))))


def mine_rules(labelled: DataFrame, min_support: float, min_pages: int, min_confidence: float, min_gain: float = 0.05) -> DataFrame:
    """Token combinations that go with bad pages: rule, tokens, confidence, support.

    `labelled` has an array of tokens and a boolean bad. A combination is found by FP-growth if bad pages
    have it, `min_pages` of them and a share of `min_support` of all at least, and kept if `min_confidence` of the pages that have it are bad and
    it is surer, by `min_gain`, than every rule with one token less.
    """
    tagged = labelled.select(F.when(F.col("bad"), F.concat("tokens", F.array(F.lit(BAD)))).otherwise(F.col("tokens")).alias("items"))
    total = tagged.count()
    miner = FPGrowth(itemsCol="items", minSupport=min(1.0, max(min_support, min_pages / max(total, 1))), minConfidence=min_confidence)
    found = miner.fit(tagged).associationRules.where(F.col("consequent") == F.array(F.lit(BAD)))
    rules = found.select(F.array_sort("antecedent").alias("tokens"), "confidence", "support")
    smaller = rules.select("tokens", F.col("confidence").alias("sure"))
    less = rules.select("tokens", "confidence", F.explode(F.transform("tokens", lambda t: F.array_remove("tokens", t))).alias("part"))
    beaten = less.join(smaller.withColumnRenamed("tokens", "part"), "part").where(F.col("sure") > F.col("confidence") - min_gain).select("tokens").distinct()
    return rules.join(beaten, "tokens", "left_anti").select(F.array_join("tokens", " ").alias("mined_rule"), "tokens", "confidence", "support")


def judge_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: list[tuple[str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    min_support: float = 0.001,
    min_pages: int = 20,
    min_confidence: float = 0.6,
) -> DataFrame:
    """One row per page: its id, host, path, rule, verdict (allow or block), mined_rule and confidence.

    `rules` are (`host/path`, verdict) pairs; a rule fits its host and all subdomains where the path
    starts with its own, and the longest wins. Where none fits, the page is blocked if a mined rule does.
    Those are mined from all pages with a row in `labels` (quality 0 or toxic 1: bad) and matched by an inverted
    index: each rule stands under its rarest token, and only pages with that token are compared with it.

    A url that is NULL or has no :// has empty host and path and no tokens: it is allowed. Labels with
    NULL in both columns don't count. Repeated pages and NULL ids give a row each.
    """
    host, path = host_and_path(F.col(url_col))
    rule, says = given_rule(F.col("host"), F.col("path"), rules)
    seen = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), url_tokens(F.col(url_col)).alias("tokens"))
    bad = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    known = labels.where("quality is not null or toxic is not null").select(F.col(id_col).alias("id"), bad.alias("bad"))
    mined = mine_rules(seen.join(known, "id").select("tokens", "bad"), min_support, min_pages, min_confidence)

    kinds = seen.select("tokens").distinct()
    listed = kinds.select("tokens", F.explode("tokens").alias("token"))
    often = listed.groupBy("token").agg(F.count("*").alias("n"))
    entries = mined.select("mined_rule", "confidence", F.col("tokens").alias("needs"), F.explode("tokens").alias("token")).join(often, "token")
    index = entries.groupBy("mined_rule", "confidence", "needs").agg(F.min_by("token", F.struct("n", "token")).alias("token"))
    fits = listed.join(index, "token").where(F.size(F.array_except("needs", "tokens")) == 0)
    best = fits.groupBy("tokens").agg(F.max(F.struct("confidence", "mined_rule")).alias("best"))
    return (
        seen.join(best, "tokens", "left")
        .select("id", "host", "path", rule.alias("rule"), says.alias("says"), "best.mined_rule", "best.confidence")
        .select(
            F.col("id").alias(id_col),
            "host",
            "path",
            "rule",
            F.coalesce("says", F.when(F.col("mined_rule").isNotNull(), "block").otherwise("allow")).alias("verdict"),
            "mined_rule",
            "confidence",
        )
    )
