"""URL filters: a written rule list, extended by rules mined from its verdicts.

A written rule names a host and a path prefix. Urls that no written rule fits
are judged by association rules: Spark's FP-growth finds combinations of url
tokens (host suffixes, path parts, query keys) that go with blocked urls, and
those with enough support and confidence block a url that has all their tokens.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.common import ascii_lower, stored
from lapsekit.sources.tables import read_table


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str


#: Host and path prefix that are always allowed or blocked; the longest fitting rule decides.
WRITTEN_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

BLOCKED = "verdict:block"
#: How clearly a token has to raise the share of blocked urls to be combined with others.
DEVIATIONS = 3.0
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host with A-Z lower-cased: after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Path: after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def written_rule(host: Column, path: Column, rules: tuple[UrlRule, ...] = WRITTEN_RULES) -> Column:
    """Struct (length, rule, verdict) of the longest rule that fits; null if none does.

    A rule fits its host and all subdomains where the path starts with its own.
    """
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(
                F.lit(len(r.host + r.path)).alias("length"),
                F.lit(r.host + r.path).alias("rule"),
                F.lit(r.verdict).alias("verdict"),
            ),
        )
        for r in rules
    ]
    return F.array_max(F.array_compact(F.array(*fits)))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens: host suffixes, first label, all path parts wherever they stand, ending and all query keys."""
    labels = F.split(host, r"\.")
    shape = lambda x: F.regexp_replace(x, "[0-9]+", "0")
    parts = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("part:"), shape(x)))
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    keys = F.transform(F.split(query, "&"), lambda x: F.concat(F.lit("key:"), F.substring_index(x, "=", 1)))
    others = F.array(
        F.concat(F.lit("top:"), F.element_at(labels, -1)),
        F.concat(F.lit("site:"), F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")),
        F.concat(F.lit("name:"), F.array_join(F.slice(labels, F.greatest(F.size(labels) - 2, F.lit(1)), 1), ".")),
        F.concat(F.lit("label:"), F.element_at(labels, 1)),
        F.concat(F.lit("digit:"), F.substring(F.regexp_extract(path, "/([0-9]+)[^/]*/?$", 1), 1, 1)),
        F.concat(F.lit("ending:"), F.regexp_extract(path, r"\.([a-z0-9]{1,5})$", 1)),
    )
    return F.array_distinct(F.filter(F.concat(others, parts, keys), lambda x: x.isNotNull() & ~x.endswith(":")))


def frequent_tokens(labelled: DataFrame, min_support: float) -> dict[str, str]:
    """Tokens that can be in a rule, each with the token that stands for it.

    Rows are (tokens, blocked), where ``blocked`` is null for urls to be judged.
    A token under the minimum support among blocked urls is in no rule, and a
    rule with a token that no url to be judged has would never be used. Tokens
    that occur in just the same labelled urls have the same rules, so one
    stands for all of them. There are at most as many as an average url has
    tokens, divided by ``min_support``.
    """
    total = labelled.where("blocked is not null").count()
    # Equal sums of row hashes mean the same rows.
    found = (
        labelled.select("blocked", F.when(F.col("blocked").isNotNull(), F.xxhash64("tokens").cast("decimal(20,0)")).alias("mark"), F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count_if("blocked").alias("n_blocked"), F.count("blocked").alias("n"), F.sum("mark").alias("mark"), F.count("*").alias("n_all"))
        .where("n_all > n")
        .where(F.col("n_blocked") >= min_support * total)
        .where("n_blocked > 0")
        .orderBy("token")
        .collect()
    )
    first = {}
    return {r.token: first.setdefault((r.n, r.mark), r.token) for r in found}


def reduced(tokens: Column, frequent: dict[str, str]) -> Column:
    """The frequent tokens, as those that stand for them."""
    if not frequent:
        return F.array().cast("array<string>")
    names = F.create_map(*(F.lit(x) for pair in frequent.items() for x in pair))
    kept = F.filter(tokens, lambda x: x.isin(list(frequent)))
    return F.array_sort(F.array_distinct(F.transform(kept, lambda x: F.element_at(names, x))))


def telling_tokens(labelled: DataFrame, min_support: float, deviations: float = DEVIATIONS) -> tuple[dict[str, float], list[str]]:
    """Tokens that block a url alone, with their support, and others that can make a rule more certain.

    A token whose urls are all blocked is a rule that no longer one can beat.
    Another token is kept if it raises the share of blocked urls, among all
    urls or among those with some other token, by more than ``deviations``
    standard deviations of what chance would give. The rest, such as optional
    query keys that say nothing about a verdict, would only multiply the
    combinations.
    """
    sets = labelled.groupBy("tokens").agg(F.count("*").alias("n"), F.count_if("blocked").alias("n_blocked"))
    everywhere = F.array_append("tokens", F.lit(""))
    pairs = (
        sets.select("n", "n_blocked", "tokens", F.explode("tokens").alias("token"))
        .select("n", "n_blocked", "token", F.explode(everywhere).alias("among"))
        .groupBy("among", "token")
        .agg(F.sum("n").alias("n"), F.sum("n_blocked").alias("n_blocked"))
    )
    total = labelled.agg(F.count("*").alias("n"), F.count_if("blocked").alias("n_blocked"))
    alone = pairs.where("among = ''").select("token", "n", "n_blocked")
    groups = total.select(F.lit("").alias("among"), "*").union(alone)
    share = groups.select("among", F.try_divide("n_blocked", "n").alias("share"))
    least = F.lit(min_support) * total.select("n").scalar()
    chance = F.sqrt(F.try_divide(F.col("share") * (1 - F.col("share")), F.col("n")))
    helpful = pairs.where(F.col("n_blocked") >= least).join(share, "among").where(F.try_divide("n_blocked", "n") > F.col("share") + deviations * chance)
    certain = {
        r.token: r.support
        for r in alone.where((F.col("n_blocked") == F.col("n")) & (F.col("n") >= least)).select("token", F.try_divide("n", total.select("n").scalar()).alias("support")).collect()
    }
    return certain, sorted(r.token for r in helpful.select("token").distinct().collect() if r.token not in certain)


def mine_rules(labelled: DataFrame, min_support: float = 0.005, min_confidence: float = 0.8) -> DataFrame:
    """Mines blocking rules from rows of (tokens, blocked).

    Returns (rule_id, needed, confidence, support): a url with all tokens in
    ``needed`` is blocked. Rules that only add tokens to another rule without
    higher confidence are left out. Both bounds are shares, so the number of
    rules depends on how many frequent tokens urls have, not on how many urls
    there are. No labelled rows or no blocked ones give no rules. Combinations
    are of :func:`telling_tokens` only.
    """
    certain, telling = telling_tokens(labelled, min_support)
    tokens = F.array_intersect("tokens", F.array(*[F.lit(t) for t in telling]).cast("array<string>"))
    baskets = labelled.select(F.when(F.col("blocked"), F.array_append(tokens, F.lit(BLOCKED))).otherwise(tokens).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    alone = labelled.sparkSession.createDataFrame([([t], 1.0, s) for t, s in certain.items()], "needed array<string>, confidence double, support double")
    mined = model.associationRules.where(F.col("consequent")[0] == BLOCKED)
    rules = stored(mined.select(F.array_sort("antecedent").alias("needed"), "confidence", "support").unionByName(alone), "url-rules")
    # Each rule looks up its own subsets by equality.
    shorter = rules.select(F.col("needed").alias("less"), F.col("confidence").alias("less_confidence"))
    subsets = F.aggregate(
        "needed",
        F.array(F.array().cast("array<string>")),
        lambda sets, token: F.concat(sets, F.transform(sets, lambda x: F.array_append(x, token))),
    )
    beaten = (
        rules.select("needed", "confidence", F.explode(subsets).alias("less"))
        .where(F.size("less") < F.size("needed"))
        .join(shorter, "less")
        .where("less_confidence >= confidence")
        .select("needed")
        .distinct()
    )
    return rules.join(beaten, "needed", "left_anti").withColumn("rule_id", F.xxhash64("needed"))


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct token sets that some rule fits, found through an index from one token of each rule."""
    index = rules.select(F.explode("needed").alias("token"), "needed").groupBy("needed").agg(F.max("token").alias("token"))
    return (
        token_sets.select("tokens")
        .distinct()
        .select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .where(F.size(F.array_except("needed", "tokens")) == 0)
        .select("tokens")
        .distinct()
    )


def judge_urls(
    urls: DataFrame,
    id_col: str,
    url_col: str,
    rules: tuple[UrlRule, ...] = WRITTEN_RULES,
    min_support: float = 0.005,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Columns (id_col, host, path, rule, verdict, mined), one row per input row.

    The verdict of the longest written rule holds; other urls are blocked if a
    mined rule fits (``mined`` is true) and allowed if not. The written
    verdicts are the labels that the mined rules learn from. Null urls and
    those without ``://`` have an empty host and path, no rule, and are allowed.
    """
    rows = urls.select(F.col(id_col), F.col(url_col).alias("_url")).select(
        id_col, "_url", url_host(F.col("_url")).alias("host"), url_path(F.col("_url")).alias("path")
    )
    rows = rows.select(
        id_col,
        "host",
        "path",
        written_rule(F.col("host"), F.col("path"), rules).alias("fit"),
        F.when(F.col("host") != "", url_tokens(F.col("_url"), F.col("host"), F.col("path")))
        .otherwise(F.array().cast("array<string>"))
        .alias("tokens"),
    )
    verdicts = lambda: rows.select("tokens", (F.col("fit.verdict") == "block").alias("blocked"))
    rows = rows.withColumn("tokens", reduced(F.col("tokens"), frequent_tokens(verdicts(), min_support)))
    labelled = verdicts().where("blocked is not null")
    mined = match_rules(rows.where("fit is null"), mine_rules(labelled, min_support, min_confidence))
    return rows.join(mined.withColumn("mined", F.lit(True)), "tokens", "left").select(
        id_col,
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("mined"), "block").otherwise("allow")).alias("verdict"),
        (F.col("fit").isNull() & F.coalesce("mined", F.lit(False))).alias("mined"),
    )


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allows or blocks every crawled page by its url."""
    return judge_urls(read_table(spark, folder, "pages"), "page_id", "url")
