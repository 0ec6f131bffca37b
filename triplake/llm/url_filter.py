"""Judge URLs by fixed host rules and by association rules mined from labelled pages.

FP-growth finds combinations of URL tokens that come with the label "block" often enough
and surely enough. Each mined rule is filed under its rarest token, so a URL meets only
the rules filed under its own tokens. Fixed rules for hosts and paths overrule mined ones.
"""

from __future__ import annotations


from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Verdict by host and path; a rule also holds for subdomains and longer paths.
HOST_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
BLOCK_ITEM = "label=block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first :// up to /, ?, # or the end, in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ?, # or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column) -> Column:
    """Distinct runs of letters and digits in host, path and query, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(url, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))


def host_rule(host: Column, path: Column, rules: dict[str, str] = HOST_RULES) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits)


def mine_block_rules(
    labelled: DataFrame, min_support: float = 0.002, min_pages: int = 10, min_confidence: float = 0.6, min_lift: float = 2.0
) -> DataFrame:
    """Token combinations that announce a blocked page: tokens, confidence, support, rarest.

    labelled needs url and blocked. A url counts once, as blocked if half its rows are. A rule
    needs a share min_support of all labelled urls, and min_pages of them; at least
    min_confidence of the urls it fits must be blocked, and min_lift times as large a share
    as overall. Tokens that always occur together are one item, so the parameters of a common
    query do not make a rule for each of their subsets.
    """
    urls = labelled.where("url is not null and blocked is not null").groupBy("url")
    urls = urls.agg((F.avg(F.col("blocked").cast("int")) >= 0.5).alias("blocked"))
    total = urls.count()
    support = max(min_support, min_pages / max(total, min_pages))
    tokens = urls.select("url", F.explode(url_tokens(F.col("url"))).alias("token"))
    where = F.sum(F.xxhash64("url").cast("decimal(38,0)")).alias("places")
    frequent = tokens.groupBy("token").agg(F.count("url").alias("freq"), where).where(F.col("freq") >= support * total)
    together = frequent.groupBy("freq", "places").agg(F.array_sort(F.collect_list("token")).alias("tokens")).withColumn("item", F.col("tokens")[0])
    # each frequent token needs its share of urls, so there are at most 1 / support for each token a url has
    items = F.broadcast(together.select("item", F.explode("tokens").alias("token")))
    held = tokens.join(items, "token").groupBy("url").agg(F.collect_set("item").alias("items"))
    none = F.array().cast("array<string>")
    label = F.when(F.col("blocked"), F.array(F.lit(BLOCK_ITEM))).otherwise(none)
    baskets = urls.join(held, "url", "left").select(F.concat(F.coalesce("items", none), label).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where((F.col("consequent")[0] == BLOCK_ITEM) & (F.col("lift") >= min_lift))
    found = rules.select("antecedent", "confidence", "support", F.explode("antecedent").alias("item")).join(F.broadcast(together), "item")
    return (
        found.groupBy("antecedent", "confidence", "support")
        .agg(F.array_sort(F.flatten(F.collect_list("tokens"))).alias("tokens"), F.min_by("item", F.struct("freq", "item")).alias("rarest"))
        .drop("antecedent")
    )


def matched_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct urls that some mined rule fits, with the confidence of the surest one."""
    tokens = urls.select("url").where("url is not null").distinct().withColumn("url_tokens", url_tokens(F.col("url")))
    return (
        tokens.withColumn("rarest", F.explode("url_tokens"))
        .join(rules, "rarest")
        .where(F.size(F.array_except("tokens", "url_tokens")) == 0)
        .groupBy("url").agg(F.max("confidence").alias("confidence"))
    )


def judge_urls(pages: DataFrame, block_rules: DataFrame, rules: dict[str, str] = HOST_RULES) -> DataFrame:
    """page_id, host, path, the fixed rule that fits or null, the verdict, and mined confidence.

    Pages without a fixed rule are blocked if a mined rule fits, and allowed otherwise. A
    null url, or one without ://, has empty host and path and is allowed unless mined
    rules fit. Repeated pages are judged each time.
    """
    matched = matched_urls(pages, block_rules)
    judged = pages.select("page_id", "url").join(matched, "url", "left").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "confidence"
    )
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    mined = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return judged.withColumn("rule", host_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "rule", F.coalesce(verdicts[F.col("rule")], mined).alias("verdict"), "confidence"
    )
