"""Classify URLs with a site allow/block list, falling back to mined association rules.

Frequent itemsets of URL tokens are mined from conditional pattern bases, as in FP-growth. The bases
are stored as tables, so an itemset can be pruned as soon as it meets the support and confidence
thresholds for a block rule, or can no longer reach them. An inverted index on each rule's rarest
token narrows each URL to a few candidate rules. Everything runs as DataFrame operations. Site lists
and rules are applied with joins, so either may be large.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    arrays_overlap,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    split,
    startswith,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from stockwright.algorithms.lookups import lookup_join
from stockwright.llm.expressions import index_range, matches
from stockwright.llm.frames import settled, unused_column_name

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate a gambling, adult, pharmacy or advertising site.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds that an itemset must meet to become a block rule.

    Attributes:
        min_support: Minimum fraction of labelled pages that contain the itemset and are blocked.
        min_pages: Minimum support as an absolute count, to avoid spurious rules on small inputs.
        min_confidence: Minimum fraction of labelled pages containing the itemset that are blocked.
    """

    min_support: float = 0.002
    min_pages: int = 5
    min_confidence: float = 0.95


def _url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_PATH_QUERY, group_index), lit(""))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return translate(_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return sorted, distinct alphabetic tokens prefixed with their URL part, e.g. ``host:shop``."""

    def tokenize_part(part: str, group_index: int) -> Column:
        words = matches(lower(_url_part(url, group_index)), r"\p{L}+")
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    tokens = concat(
        tokenize_part("host", 1), tokenize_part("path", 2), tokenize_part("query", 3)
    )
    return sort_array(array_distinct(tokens))


def create_site_list(
    spark: SparkSession, entries: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a small site list DataFrame from ``(verdict, host, path)`` tuples."""
    rows = array(*[struct(*map(lit, entry)) for entry in entries])
    typed = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1).select(inline(typed))


def apply_site_list(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching entry.

    An entry matches its host and all subdomains when its path is a prefix of the URL's path. Ties
    prefer the longer host, then block over allow. Entries containing nulls are ignored. A null URL,
    or one without ``://``, has an empty host and path. ``rule`` and ``verdict`` are null when no
    entry matches.
    """
    sites = sites.select("verdict", "host", "path").dropna().distinct()
    max_depth = sites.agg(F.max(F.size(split("host", r"\.")))).first()[0] or 0
    url = col("url").cast("string")
    pages = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    domains = transform(
        index_range(1, lit(max_depth + 1)),
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    host_paths = pages.select("host", "path").distinct()
    host_paths = host_paths.withColumn("domain", explode(array_distinct(domains)))
    candidates = lookup_join(
        host_paths, sites.toDF("verdict", "domain", "prefix"), "domain", "inner"
    )
    rule = concat("domain", "prefix")
    rank = struct(length(rule), length("domain"), "verdict", rule.alias("rule"))
    best = candidates.filter(startswith("path", "prefix")).groupBy("host", "path")
    best = best.agg(F.max(rank).alias("best")).select(
        "host", "path", "best.rule", "best.verdict"
    )
    return lookup_join(pages.drop("rule", "verdict"), best, ["host", "path"])


def generate_weak_labels(
    pages: DataFrame, sites: DataFrame, host_words: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Return each ``url`` of an unlabelled crawl with a heuristic ``blocked`` label.

    A page is labelled blocked if the site list blocks it or a host token is in ``host_words``.
    """
    blocked_tokens = array(*[lit(f"host:{word}") for word in host_words]).cast(
        "array<string>"
    )
    with_verdicts = apply_site_list(pages.select("url"), sites)
    has_keyword = arrays_overlap(url_tokens(col("url")), blocked_tokens)
    return with_verdicts.select(
        "url", (col("verdict").eqNullSafe(BLOCK) | has_keyword).alias("blocked")
    )


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each basket to every rule whose ``items`` are a subset of its ``tokens``."""
    probes = baskets.withColumn("rarest", explode("tokens"))
    return lookup_join(probes, rules, "rarest", "inner").filter(
        "size(array_except(items, tokens)) = 0"
    )


def _page_count_aggregates() -> list[Column]:
    return [F.sum("pages").alias("pages"), F.sum("blocks").alias("blocks")]


def _with_representative_tokens(tokens: DataFrame) -> DataFrame:
    """Add ``leader``, the representative of all ``tokens`` that occur in exactly the same baskets."""
    keys = ["pages", "blocks", "baskets_hash"]
    return lookup_join(
        tokens, tokens.groupBy(*keys).agg(F.min("token").alias("leader")), keys
    )


def _conditional_bases(bases: DataFrame) -> DataFrame:
    """Extend each ``stem`` with each token in ``rest``, keeping later tokens as the new ``rest``."""
    exploded = bases.select("*", posexplode("rest").alias("at", "token"))
    prefix = sort_array(array_append("stem", col("token"))).alias("stem")
    suffix = F.slice("rest", col("at") + 2, F.size("rest")).alias("rest")
    return (
        exploded.filter("at + 1 < size(rest)")
        .groupBy(prefix, suffix)
        .agg(*_page_count_aggregates())
    )


def _candidate_itemsets(
    bases: DataFrame, prev_itemsets: DataFrame, min_count: int, is_rule: Column
) -> DataFrame:
    """Extend each ``stem`` by one ``token``, keeping ``items`` that could be part of a minimal rule.

    A candidate is pruned if one of its subsets in ``prev_itemsets`` is already a rule or matches the
    same number of allowed pages: a token that excludes no allowed page cannot raise confidence.
    """
    candidates = (
        bases.withColumn("token", explode("rest"))
        .groupBy("stem", "token")
        .agg(*_page_count_aggregates())
    )
    items = sort_array(array_append("stem", col("token")))
    candidates = candidates.filter(col("blocks") >= min_count).withColumn(
        "items", items
    )
    subsets = explode(transform("items", lambda token: array_remove("items", token)))
    subset_stats = prev_itemsets.select(
        col("items").alias("part"),
        expr("pages - blocks AS allowed"),
        is_rule.alias("decides"),
    )
    joined = lookup_join(
        candidates.withColumn("part", subsets), subset_stats, "part", "inner"
    )
    is_needed = expr("every(NOT decides AND pages - blocks < allowed) AS needed")
    return (
        joined.groupBy(*candidates.columns)
        .agg(is_needed)
        .filter("needed")
        .drop("needed")
    )


def _prune_conditional_bases(
    bases: DataFrame, candidates: DataFrame, is_rule: Column
) -> DataFrame:
    """Keep the ``bases`` that can still yield a rule, restricted to extensions in ``candidates``.

    The upper bound on confidence assumes a stem retains all its blocked pages and only the allowed
    pages that contain every extension. Tokens that exclude the most allowed pages are sorted first,
    which tightens the bound for the remaining tokens.
    """
    ranked = sort_array(collect_list(struct(expr("pages - blocks"), "token")))
    extensions = candidates.groupBy("stem").agg(ranked["token"].alias("followers"))
    bases = lookup_join(bases, extensions, "stem", "inner")
    bases = bases.withColumn("rest", array_intersect("followers", "rest")).filter(
        "size(rest) > 1"
    )
    best_case = bases.withColumn(
        "pages", expr("if(size(rest) = size(followers), pages, blocks)")
    )
    viable_stems = (
        best_case.groupBy("stem")
        .agg(*_page_count_aggregates())
        .filter(is_rule)
        .select("stem")
    )
    return lookup_join(bases, viable_stems, "stem", "semi")


def _mine_multi_token_rules(
    baskets: DataFrame, tokens: DataFrame, min_count: int, is_rule: Column
) -> Iterator[DataFrame]:
    """Yield rules of two or more frequent ``tokens`` by size, including all minimal ones."""
    tokens = settled(_with_representative_tokens(tokens), "url-leaders")
    representatives = tokens.filter("token = leader")
    ranks = representatives.select(
        "token", struct(expr("pages - blocks"), "token").alias("rank")
    )
    entries = lookup_join(
        baskets.withColumn("token", explode("tokens")), ranks, "token", "inner"
    )
    suffix = sort_array(collect_list("rank"))["token"].alias("rest")
    bases = entries.groupBy(*baskets.columns).agg(suffix)
    bases = bases.withColumn("stem", array().cast("array<string>"))
    itemsets, size = representatives.withColumn("items", array("token")), 1
    while not itemsets.filter(~is_rule).isEmpty():
        bases, size = settled(_conditional_bases(bases), "url-bases"), size + 1
        itemsets = settled(
            _candidate_itemsets(bases, itemsets, min_count, is_rule), "url-combinations"
        )
        rules = itemsets.filter(is_rule).select("items", "pages", "blocks")
        token_cols = [f"token_{index}" for index in range(size)]
        for index, token_col in enumerate(token_cols):
            members = tokens.select("leader", col("token").alias(token_col))
            rules = lookup_join(
                rules.withColumn("leader", get("items", index)), members, "leader"
            )
        yield rules.select(
            sort_array(array(*token_cols)).alias("items"), "pages", "blocks"
        )
        bases = _prune_conditional_bases(bases, itemsets.filter(~is_rule), is_rule)


def mine_block_rules(
    labelled: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine association rules from rows with a ``url`` and a ``blocked`` label.

    Each rule has ``items`` (its tokens), ``rarest`` (its least frequent token), ``support`` and
    ``confidence``. Supersets of another rule are dropped. Rows with a null label are ignored and
    duplicate rows are counted separately. The result is empty if too few rows are blocked.
    """
    tokens = url_tokens(col("url").cast("string")).alias("tokens")
    examples = labelled.select(tokens, col("blocked").cast("boolean")).dropna()
    examples = settled(examples, "labelled-urls")
    n_total, n_blocked = examples.agg(count("*"), count_if("blocked")).first()
    min_count = max(config.min_pages, math.ceil(config.min_support * n_total), 1)
    counts = [count("*").alias("pages"), count_if("blocked").alias("blocks")]
    baskets = settled(examples.groupBy("tokens").agg(*counts), "url-baskets")
    entries = baskets.withColumn("hash", xxhash64("tokens"))
    entries = entries.withColumn("token", explode("tokens"))
    frequent = entries.groupBy("token").agg(
        *_page_count_aggregates(), bit_xor("hash").alias("baskets_hash")
    )
    frequent = settled(frequent.filter(col("blocks") >= min_count), "url-tokens")

    confidence = try_divide("blocks", "pages")
    is_rule = (col("blocks") >= min_count) & (confidence >= config.min_confidence)
    itemsets = frequent.filter(is_rule).select(
        array("token").alias("items"), "pages", "blocks"
    )
    for new_rules in _mine_multi_token_rules(
        baskets, frequent.filter(~is_rule), min_count, is_rule
    ):
        itemsets = itemsets.union(new_rules)
    rarity = frequent.select("token", struct("pages", "token").alias("rarity"))
    members = lookup_join(
        itemsets.withColumn("token", explode("items")), rarity, "token", "inner"
    )
    with_rarest = members.groupBy(*itemsets.columns).agg(
        F.min("rarity")["token"].alias("rarest")
    )
    rules = with_rarest.select(
        "items",
        "rarest",
        (col("blocks") / max(n_total, 1)).alias("support"),
        confidence.alias("confidence"),
    )
    rules = settled(rules, "url-rules")
    supersets = _match_rules(rules.selectExpr("items AS tokens"), rules).filter(
        "tokens != items"
    )
    return rules.join(supersets.selectExpr("tokens AS items"), "items", "anti")


def classify_urls(
    pages: DataFrame, sites: DataFrame, block_rules: DataFrame
) -> DataFrame:
    """Add the ``apply_site_list`` columns, plus the best ``mined_rule`` and its ``confidence``.

    The site list's ``verdict`` takes precedence. An unlisted page is blocked if it matches a rule
    from ``mine_block_rules`` and allowed otherwise, so null or empty URLs are allowed. Matching
    rules are ranked by confidence, then support, then tokens, all descending. Each row is classified
    by its full URL alone, so null ids and duplicate rows are preserved.
    """
    tokens_col = unused_column_name(pages, "tokens")
    tokens = url_tokens(col("url").cast("string"))
    matched_rules = _match_rules(
        pages.select(tokens.alias("tokens")).distinct(), block_rules
    )
    rank = struct("confidence", "support", "items")
    best = matched_rules.groupBy("tokens").agg(F.max(rank).alias("best"))
    best = best.select(
        col("tokens").alias(tokens_col),
        array_join("best.items", " & ").alias("mined_rule"),
        "best.confidence",
    )
    with_verdicts = apply_site_list(pages.drop("mined_rule", "confidence"), sites)
    classified = lookup_join(
        with_verdicts.withColumn(tokens_col, tokens), best, tokens_col
    ).drop(tokens_col)
    mined_verdict = when(col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    return classified.withColumn("verdict", coalesce("verdict", mined_verdict))
