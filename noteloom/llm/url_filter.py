"""Filters URLs using a host/path allow/block list and association rules mined from labelled URLs.

An association rule is a set of URL tokens that predicts "block" (Liu, Hsu and Ma, 1998). Rules are
matched through an inverted index keyed by each rule's rarest token, so a URL is compared only with
candidate rules rather than the full rule set.
"""

import math
from collections.abc import Iterator

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteloom.llm.groups import attach
from noteloom.llm.rows import pack_rows, union_all, unpack_rows
from noteloom.scaling.scratch import IterationCheckpoint, materialize
from noteloom.scaling.skew import lookup

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_HOST, _PATH, _QUERY = 1, 2, 3
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Extract the host: the text after the first `://` up to `/`, `?` or `#`, with A-Z lowercased."""
    return F.translate(_extract_url_part(url, _HOST), _UPPER_CASE, _UPPER_CASE.lower())


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to `?` or `#`."""
    return _extract_url_part(url, _PATH)


def url_tokens(url: Column) -> Column:
    """Tokenize a URL into distinct lowercase words prefixed by component, such as `host:shop`."""

    def tokenize_part(prefix: str, group_index: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group_index)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    tokens = F.concat(
        tokenize_part("host", _HOST),
        tokenize_part("path", _PATH),
        tokenize_part("query", _QUERY),
    )
    return F.sort_array(F.array_distinct(tokens))


def filter_urls(
    pages: DataFrame,
    filter_list: DataFrame,
    rules: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Annotate every row of `pages` with its URL's `host`, `path` and `verdict` (allow or block).

    A `filter_list` entry (`host`, `path`, `verdict`) matches its host and all subdomains by path
    prefix. The longest match sets the verdict and is reported in `rule`; block takes precedence on
    ties. A URL with no matching entry is blocked if it matches any of the mined `rules`. The
    highest-confidence match is reported in `mined_tokens` and `confidence`, whatever the verdict.

    A URL that is null or lacks `://` has an empty host and path, and is allowed. Long URLs are not
    truncated, and duplicate URLs are evaluated once. Other columns are preserved unless they share
    a name with an output column. Empty input returns an empty result.
    """
    url = F.col("url")
    url_or_empty = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    packed_pages = pack_rows(
        pages, F.col(id_col).alias("page"), url_or_empty.alias("url")
    )
    urls = packed_pages.select("url").distinct()
    url_matches = _find_longest_matches(urls, filter_list)
    if rules is None:
        null_rule = F.lit(None).cast(
            "struct<confidence: double, tokens: array<string>>"
        )
        url_matches = url_matches.withColumn("mined", null_rule)
    else:
        rule_matches = _match_rules(urls.withColumn("tokens", url_tokens(url)), rules)
        best_rule = F.max(
            F.struct("rule.confidence", "rule.support", "rule.tokens")
        ).alias("mined")
        url_matches = url_matches.join(
            rule_matches.groupBy("url").agg(best_rule), "url", "full"
        )
    mined_verdict = F.when(F.isnull("mined"), ALLOW).otherwise(BLOCK)
    return unpack_rows(
        attach(packed_pages, url_matches, "url", spread_by="page"),
        host=url_host(url),
        path=url_path(url),
        rule=F.col("entry.name"),
        verdict=F.coalesce("entry.verdict", mined_verdict),
        mined_tokens=F.col("mined.tokens"),
        confidence=F.col("mined.confidence"),
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_count: int = 5,
    min_confidence: float = 0.9,
    basket_tokens: int = 10,
    url_col: str = "url",
    blocked_col: str = "blocked",
) -> DataFrame:
    """Mine the minimal sets of `tokens` that predict a blocked URL, using FP-growth.

    A rule's `support` is the number of blocked rows containing all its tokens. It must be at least
    `min_count` and at least `min_support` times the row count. Its `confidence` is the blocked
    fraction of all rows with those tokens, and its `key` is its rarest token. Rows with a null
    label are dropped, and duplicate rows count separately. With no blocked rows, the result is empty.

    FP-growth enumerates up to 2^n itemsets for a URL with n frequent tokens. For URLs with more
    than `basket_tokens`, itemsets are therefore grown level by level and pruned once they can't
    yield a minimal rule. The result does not depend on `basket_tokens`.
    """
    is_blocked = F.col(blocked_col).cast("boolean")
    checkpoint = IterationCheckpoint()
    examples = checkpoint.advance(
        labelled_urls.filter(is_blocked.isNotNull()).select(
            F.monotonically_increasing_id().alias("example"),
            url_tokens(F.col(url_col).cast("string")).alias("tokens"),
            is_blocked.alias("blocked"),
        ),
        rows=F.count("*"),
    )
    support_threshold = max(
        1, min_count, math.ceil(min_support * checkpoint.measures["rows"])
    )
    examples = materialize(_keep_frequent_tokens(examples, support_threshold))
    # URLs that differ only in infrequent tokens match the same rules, so aggregate them.
    checkpoint = IterationCheckpoint()
    is_long = F.size("items") > basket_tokens
    is_long_and_blocked = is_long & (F.col("support") > 0)
    basket_counts = checkpoint.advance(
        examples.groupBy("items").agg(*_label_counts()),
        long=F.count_if(is_long_and_blocked),
    ).withColumn("tokens", F.col("items.token"))
    candidates = materialize(
        _mine_frequent_itemsets(
            examples.filter(F.col("blocked") & ~is_long), support_threshold
        )
    )
    itemset_stats = [
        _count_itemset_support(candidates, basket_counts, support_threshold).drop(
            "rule"
        )
    ]
    if checkpoint.measures["long"]:
        itemset_stats += _grow_itemsets(
            basket_counts.filter(is_long_and_blocked),
            basket_counts,
            support_threshold,
            min_confidence,
        )
    rules = materialize(
        union_all(itemset_stats)
        .filter(F.col("confidence") >= min_confidence)
        .drop("allowed")
        .distinct()
    )
    redundant_rules = _match_rules(rules.select("tokens"), rules).filter(
        "tokens != rule.tokens"
    )
    return materialize(
        rules.join(redundant_rules.select("tokens"), "tokens", "left_anti")
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def _keep_frequent_tokens(examples: DataFrame, support_threshold: int) -> DataFrame:
    """Return each example's label and `items`: tokens meeting `support_threshold`, rarest first."""
    occurrences = examples.select(
        "example", "blocked", F.explode("tokens").alias("token")
    )
    frequent_tokens = materialize(
        occurrences.groupBy("token")
        .agg(*_label_counts())
        .filter(F.col("support") >= support_threshold)
    )
    return (
        lookup(occurrences, frequent_tokens, "token")
        .groupBy("example", "blocked")
        .agg(F.sort_array(F.collect_list(F.struct("urls", "token"))).alias("items"))
    )


def _label_counts() -> list[Column]:
    return [F.count_if("blocked").alias("support"), F.count("*").alias("urls")]


def _mine_frequent_itemsets(examples: DataFrame, support_threshold: int) -> DataFrame:
    """Mine sets of `tokens` in at least `support_threshold` examples, with the rarest as `key`."""
    checkpoint = IterationCheckpoint()
    baskets = checkpoint.advance(examples.select("items"), rows=F.count("*"))
    min_support = (support_threshold - 0.5) / max(
        checkpoint.measures["rows"], support_threshold
    )
    return (
        FPGrowth(minSupport=min_support)
        .fit(baskets)
        .freqItemsets.select(*_key_and_token_columns())
    )


def _grow_itemsets(
    baskets: DataFrame,
    basket_counts: DataFrame,
    support_threshold: int,
    min_confidence: float,
) -> Iterator[DataFrame]:
    """Yield itemsets and their counts by increasing size, covering every minimal rule in `baskets`.

    An itemset is not extended if it is infrequent, meets `min_confidence`, or its last token
    excluded no allowed URL: any rule built from it would be at least as confident without that token.
    """
    itemsets = baskets.select(F.explode("items").alias("item")).select(
        F.array("item").alias("items"), F.lit(None).cast("long").alias("allowed")
    )
    is_more_selective = F.isnull("rule.allowed") | (
        F.col("allowed") < F.col("rule.allowed")
    )
    is_low_confidence = F.col("confidence") < min_confidence
    while True:
        candidates = materialize(
            itemsets.distinct().select("*", *_key_and_token_columns())
        )
        checkpoint = IterationCheckpoint()
        level = checkpoint.advance(
            _count_itemset_support(candidates, basket_counts, support_threshold).filter(
                is_more_selective
            ),
            growing=F.count_if(is_low_confidence),
        )
        yield level.drop("rule")
        if not checkpoint.measures["growing"]:
            return
        frontier = level.filter(is_low_confidence).select(
            "key", "tokens", "rule.items", "allowed"
        )
        extension_items = F.filter(
            "items", lambda item: item > F.element_at("rule.items", -1)
        )
        itemsets = (
            _match_rules(baskets, frontier)
            .select("rule", F.explode(extension_items).alias("item"))
            .select(
                F.array_append("rule.items", F.col("item")).alias("items"),
                "rule.allowed",
            )
        )


def _key_and_token_columns() -> list[Column]:
    return [
        F.array_min("items")["token"].alias("key"),
        F.sort_array("items.token").alias("tokens"),
    ]


def _count_itemset_support(
    itemsets: DataFrame, basket_counts: DataFrame, support_threshold: int
) -> DataFrame:
    """Return the frequent `itemsets` with their `support`, `confidence` and `allowed` URL count."""
    support = F.col("support")
    url_count = F.col("urls")
    return (
        _match_rules(basket_counts, itemsets)
        .groupBy("rule")
        .agg(F.sum(support).alias("support"), F.sum(url_count).alias("urls"))
        .filter(support >= support_threshold)
        .withColumns(
            {"confidence": support / url_count, "allowed": url_count - support}
        )
        .select("rule.key", "rule.tokens", "support", "confidence", "allowed", "rule")
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every `rule` whose tokens are a subset of the row's `tokens`."""
    index = rules.select("key", F.struct("*").alias("rule"))
    candidates = lookup(df.withColumn("key", F.explode("tokens")), index, "key")
    return candidates.filter(F.size(F.array_except("rule.tokens", "tokens")) == 0)


def _find_longest_matches(urls: DataFrame, filter_list: DataFrame) -> DataFrame:
    """Return each `url` that matches `filter_list`, with its longest matching `entry`."""
    entries = filter_list.select("host", "path", "verdict").dropna()
    max_labels = entries.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    host = url_host(F.col("url"))
    domains = [
        F.substring_index(host, ".", -num_labels)
        for num_labels in range(1, max_labels + 1)
    ]
    name = F.concat("host", "path")
    entry = F.struct(F.length(name).alias("length"), "verdict", name.alias("name"))
    url_domains = urls.withColumn(
        "host", F.explode(F.array_distinct(F.array(*domains)))
    )
    return (
        lookup(url_domains, entries, "host")
        .filter(F.startswith(url_path(F.col("url")), "path"))
        .groupBy("url")
        .agg(F.max(entry).alias("entry"))
    )
