"""URL filtering: explicit rules first, then association rules mined from labelled pages.

FP-growth finds combinations of url tokens (domains, words of host, path and query)
that are frequent among labelled pages.  Those with which a page is bad with high
confidence become blocking rules.  A rule is indexed under one of its
tokens, the rarest, and looked up from each url's tokens; only then are the rest of
its tokens compared.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.session import stored

#: (verdict, host, path): a rule covers the host and its subdomains, for paths that begin with its path.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
#: A combination of tokens must occur on this share of the labelled pages and on so many of them,
#: and mean a bad page so often.  Rules have up to LONGEST tokens.
SUPPORT, LEAST_PAGES, CONFIDENCE, LONGEST = 0.001, 5, 0.8, 3
BAD = "=bad"

_AFTER = r"^.*?://"


def _part(url: Column, pattern: str) -> Column:
    """The first group of ``pattern`` in the url, empty for a null or where it doesn't match."""
    return F.coalesce(F.regexp_extract(url, f"(?s){pattern}", 1), F.lit(""))


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased."""
    return F.translate(_part(url, _AFTER + r"([^/?#]*)"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return _part(url, _AFTER + r"[^/?#]*([^?#]*)")


def url_tokens(url: Column) -> Column:
    """Distinct tokens: every domain the host belongs to, and the words of path and query.
    Numbers stand for themselves only by their length, so that pages of one kind look alike."""
    labels = F.split(host_of(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.concat(F.lit("host:"), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    rest = F.regexp_replace(F.lower(_part(url, _AFTER + r"[^/?#]*(.*)")), r"[0-9]", "0")
    words = F.transform(F.split(rest, r"[^\p{L}0-9_]+"), lambda w: F.concat(F.lit("word:"), w))
    parts = F.transform(host_words(url), lambda w: F.concat(F.lit("name:"), w))
    return F.array_distinct(F.filter(F.concat(domains, parts, words), lambda t: ~t.isin("host:", "name:", "word:")))


def host_words(url: Column) -> Column:
    return F.split(host_of(url), r"[^\p{L}0-9]+")


def token_items(labelled: DataFrame, least: float) -> DataFrame:
    """token, item: the tokens that rules can be made of, those on at least ``least`` bad pages.
    Tokens on the very same labelled pages are one item, as labels can't tell them apart."""
    tokens = labelled.select("bad", F.xxhash64("page_id").alias("page"), F.explode("tokens").alias("token"))
    return (tokens.groupBy("token").agg(F.count(F.lit(1)).alias("pages"), F.count_if("bad").alias("bad_pages"),
                                        F.sum(F.col("page").cast("decimal(38,0)")).alias("which"))
            .where(F.col("bad_pages") >= least)
            .groupBy("pages", "which").agg(F.min("token").alias("item"), F.collect_list("token").alias("alike"))
            .select(F.explode("alike").alias("token"), "item"))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE,
               longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Blocking rules (tokens, confidence) from ``labelled`` (page_id, tokens, bad boolean), and the
    items (token, item) they are made of: any token of an item fulfils its part of a rule.  A rule
    is dropped if a shorter one within it is a rule too, as it would block nothing more."""
    pages = labelled.count()
    least = max(LEAST_PAGES, support * pages)
    items = stored(token_items(labelled, least), "url-items")
    kept = (labelled.withColumn("token", F.explode("tokens")).join(items, "token")
            .groupBy("page_id", "bad").agg(F.collect_set("item").alias("items"))
            .select(F.when(F.col("bad"), F.concat("items", F.array(F.lit(BAD)))).otherwise(F.col("items")).alias("items")))
    kept = stored(kept, "url-token-sets")
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, least / max(kept.count(), 1)),
                     minConfidence=confidence).fit(kept).associationRules
    rules = (found.where((F.element_at("consequent", 1) == BAD) & (F.size("antecedent") <= longest))
             .select(F.array_sort("antecedent").alias("tokens"), "confidence"))
    rules = stored(rules, "url-rules")
    shorter = rules.select(F.col("tokens").alias("part"), F.explode("tokens").alias("token"))
    implied = (rules.withColumn("token", F.explode("tokens")).join(shorter, "token")
               .where((F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0))
               .select("tokens").distinct())
    return rules.join(implied, "tokens", "left_anti"), items


def blocked_tokens(token_sets: DataFrame, rules: DataFrame, items: DataFrame) -> DataFrame:
    """The distinct ``tokens`` arrays of ``token_sets`` that some rule covers."""
    used = rules.select(F.explode("tokens").alias("item")).distinct()
    sets = (token_sets.select("tokens").distinct().withColumn("token", F.explode("tokens"))
            .join(items.join(used, "item"), "token").groupBy("tokens").agg(F.collect_set("item").alias("items")))
    sets = stored(sets, "url-item-sets")
    frequency = (sets.select(F.explode("items").alias("token"))
                 .groupBy("token").agg(F.count(F.lit(1)).alias("uses")))
    index = (rules.select(F.col("tokens").alias("rule"), F.explode("tokens").alias("token")).join(frequency, "token")
             .groupBy("rule").agg(F.min_by("token", F.struct("uses", "token")).alias("token")))
    return (sets.withColumn("token", F.explode("items")).join(index, "token")
            .where(F.size(F.array_except("rule", "items")) == 0).select("tokens").distinct())


def explicit_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """The longest rule that fits, as struct (rule, verdict); null if none does."""
    chosen = F.lit(None)
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        found = F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))
        chosen = F.when(fits, found).otherwise(chosen)
    return chosen


def judge_urls(pages: DataFrame, labels: DataFrame, rules: tuple = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block) for every row of ``pages`` (page_id, url).

    ``labels`` (doc_id, quality, toxic) marks some pages by their page_id; a page counts as bad
    if its quality is 0 or it is toxic.  Nothing else is known of a url: where labels don't go with
    hosts or words, no rule is found.  A url without :// , or none, has an empty host and path, fits no rule and is allowed.  Equal urls are judged alike.  Without labels nothing is mined.
    """
    tokens = stored(pages.select("page_id", "url", url_tokens(F.col("url")).alias("tokens")), "url-tokens")
    bad = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    marked = (tokens.join(labels.withColumnRenamed("doc_id", "page_id"), "page_id")
              .where(F.col("quality").isNotNull() | F.col("toxic").isNotNull()).select("page_id", "tokens", bad.alias("bad")))
    blocked = blocked_tokens(tokens, *mine_rules(marked)).withColumn("mined", F.lit("block"))
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    return (tokens.join(blocked, "tokens", "left")
            .select("page_id", host.alias("host"), path.alias("path"), "mined",
                    explicit_rule(host, path, rules).alias("explicit"))
            .select("page_id", "host", "path", F.col("explicit.rule").alias("rule"),
                    F.coalesce("explicit.verdict", "mined", F.lit("allow")).alias("verdict")))


def url_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on every page's url in ``folder``."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"),
                      spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic"))
