"""URL filtering by allowlist and blocklist rules, falling back to token rules mined from labelled URLs.

FP-growth enumerates every subset of a frequent transaction, so its runtime doubles with each token in a URL. The few
URLs that are too long for it are mined level-wise instead. A frequent itemset has at least half the minimum support in
one of the two partitions (Savasere et al., 1995), so none is missed; all candidates are then counted over all URLs.
"""

import itertools
import math
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from holdfast.llm.combination_index import find_combinations
from holdfast.llm.staging import scratch_tables
from holdfast.sources.tables import create_local_dataframe

ALLOW, BLOCK = "allow", "block"

# URLs with more frequent tokens than this are considered long and are excluded from FP-growth.
FP_GROWTH_TOKENS = 12
MOST_COMBINATIONS = 500_000
_LONGEST_TOKEN = 64

_PARTS = r"://([^/?#]*)([^?#]*)"
# Field order sets precedence: the maximum struct is the longest rule, with ties going to block rules.
_LISTED = "struct<length: int, verdict: string, rule: string, path: string>"


class ListedRule(NamedTuple):
    """Matches URLs on a lower-case host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


class MinedRule(NamedTuple):
    """Matches URLs with all ``tokens`` (rarest first). ``support`` and ``confidence`` are the count and fraction blocked."""

    tokens: tuple[str, ...]
    support: int
    confidence: float


def _tokenize_url() -> Column:
    """Extract the distinct lower-case runs of letters or of digits after the scheme, splitting overlong runs."""
    token_pattern = rf"\p{{L}}{{1,{_LONGEST_TOKEN}}}|\p{{N}}{{1,{_LONGEST_TOKEN}}}"
    after_scheme = F.regexp_replace(F.lower("url"), r"^[a-z][a-z0-9+.-]*+://", "")
    return F.array_distinct(F.regexp_extract_all(after_scheme, F.lit(token_pattern), 0))


def _count_support(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.expr("count_if(blocked) AS support"), F.expr("count(*) AS urls")
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _collect_combinations(combinations: DataFrame) -> list[Row]:
    rows = combinations.take(MOST_COMBINATIONS + 1)
    if len(rows) > MOST_COMBINATIONS:
        raise ValueError(
            f"more than {MOST_COMBINATIONS} token combinations are frequent; raise the minimum support"
        )
    return rows


def _mine_short_url_itemsets(
    urls: DataFrame, min_count: int, max_tokens: int
) -> Iterator[tuple[int, ...]]:
    transactions = urls.filter(f"blocked AND size(items) <= {FP_GROWTH_TOKENS}")
    if (count := transactions.count()) >= min_count:
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / count)
            .fit(transactions)
            .freqItemsets
        )
        yield from (
            tuple(sorted(row.items))
            for row in _collect_combinations(
                itemsets.filter(F.size("items") <= max_tokens)
            )
        )


def _mine_long_url_itemsets(
    baskets: DataFrame,
    tokens: list[Row],
    min_long_count: int,
    min_count: int,
    max_tokens: int,
) -> Iterator[tuple[int, ...]]:
    """Mine itemsets level-wise, extending each by one token of higher frequency per pass.

    An itemset with confidence 1 cannot be improved, and a token that excludes no URL leaves confidence unchanged.
    Both cases are pruned, which ends the search early for URLs that share many tokens.
    """
    baskets = baskets.selectExpr(
        "*", f"if(size(items) > {FP_GROWTH_TOKENS}, support, 0) AS long_support"
    )
    frontier = [
        ((item,), row.urls) for item, row in enumerate(tokens) if row.support < row.urls
    ]
    while frontier and len(frontier[0][0]) < max_tokens:
        parents = [
            (index, items[-1], url_count)
            for index, (items, url_count) in enumerate(frontier)
        ]
        parents = create_local_dataframe(
            baskets.sparkSession, parents, "number int, last_item int, parent_urls long"
        )
        extensions = _collect_combinations(
            baskets.withColumn(
                "number",
                F.explode(find_combinations("items", [items for items, _ in frontier])),
            )
            .join(F.broadcast(parents), "number")
            .withColumn(
                "item", F.expr("explode(filter(items, item -> item > last_item))")
            )
            .groupBy("number", "parent_urls", "item")
            .agg(*_sum_columns("support", "long_support", "urls"))
            .filter(
                f"support >= {min_count} AND long_support >= {min_long_count} AND urls < parent_urls"
            )
        )
        itemsets = [(*frontier[row.number][0], row.item) for row in extensions]
        yield from itemsets
        frontier = [
            (items, row.urls)
            for items, row in zip(itemsets, extensions)
            if row.support < row.urls
        ]


def _prune_redundant_rules(rules: list[MinedRule]) -> list[MinedRule]:
    confidences = {rule.tokens: rule.confidence for rule in rules}

    def improves_confidence(rule: MinedRule) -> bool:
        subsets = (
            subset
            for size in range(len(rule.tokens))
            for subset in itertools.combinations(rule.tokens, size)
        )
        return all(confidences.get(subset, 0) < rule.confidence for subset in subsets)

    return list(filter(improves_confidence, rules))


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_urls: int = 10,
    min_confidence: float = 0.9,
    max_tokens: int = 3,
) -> list[MinedRule]:
    """Mine all block rules, highest confidence first, from all rows of ``url`` and a boolean ``blocked``.

    A rule has up to ``max_tokens`` tokens. It must match at least ``min_urls`` and a ``min_support`` fraction of the
    blocked URLs, reach ``min_confidence``, and have higher confidence than any rule with a subset of its tokens. Long
    URLs are not truncated. Rows with a null are ignored, and URLs are deduplicated per label. Raises ``ValueError`` if
    more than ``MOST_COMBINATIONS`` itemsets reach the minimum support.
    """
    valid_urls = labelled.filter("url IS NOT NULL AND blocked IS NOT NULL").selectExpr(
        "url", "boolean(blocked) AS blocked"
    )
    with scratch_tables(labelled.sparkSession) as persist:
        urls = persist(
            valid_urls.distinct().select("blocked", _tokenize_url().alias("tokens"))
        )
        min_count = max(
            1, min_urls, math.ceil(min_support * urls.filter("blocked").count())
        )
        counts = _count_support(
            urls.selectExpr("blocked", "explode(tokens) AS token"), "token"
        )
        tokens = sorted(
            _collect_combinations(counts.filter(f"support >= {min_count}")),
            key=lambda row: (row.urls, row.token),
        )

        # Encode each URL as the ids of its frequent tokens, rarest first. URLs with the same ids form one basket.
        urls = persist(
            urls.select(
                "blocked",
                find_combinations("tokens", [[row.token] for row in tokens]).alias(
                    "items"
                ),
            )
        )
        baskets = persist(_count_support(urls, "items"))
        long_url_count = urls.filter(
            f"blocked AND size(items) > {FP_GROWTH_TOKENS}"
        ).count()
        min_long_count = min(long_url_count, min_count // 2) + 1
        itemsets = {(item,) for item in range(len(tokens))}
        itemsets.update(
            _mine_short_url_itemsets(urls, min_count - min_long_count + 1, max_tokens)
        )
        if long_url_count >= min_long_count:
            itemsets.update(
                _mine_long_url_itemsets(
                    baskets, tokens, min_long_count, min_count, max_tokens
                )
            )

        candidates = sorted(itemsets)
        stats = baskets.withColumn(
            "number", F.explode(find_combinations("items", candidates))
        ).groupBy("number")
        stats = stats.agg(*_sum_columns("support", "urls")).withColumn(
            "confidence", F.expr("support / urls")
        )
        rule_rows = _collect_combinations(
            stats.filter(
                (F.col("support") >= min_count)
                & (F.col("confidence") >= min_confidence)
            )
        )
    rules = [
        MinedRule(
            tuple(tokens[item].token for item in candidates[row.number]),
            row.support,
            row.confidence,
        )
        for row in rule_rows
    ]
    return sorted(
        _prune_redundant_rules(rules),
        key=lambda rule: (-rule.confidence, -rule.support, rule.tokens),
    )


def _with_listed_rule(urls: DataFrame, rules: Sequence[ListedRule]) -> DataFrame:
    """Add the best matching rule as ``listed``, using one broadcast join per distinct label count in the rule hosts."""
    rules_by_label_count = defaultdict(lambda: defaultdict(list))
    for verdict, host, path in rules:
        rules_by_label_count[host.count(".") + 1][host].append(
            (len(host + path), verdict, host + path, path)
        )
    urls = urls.withColumn("listed", F.lit(None).cast(_LISTED))
    best_rule = F.expr(
        "greatest(listed, array_max(filter(rules, rule -> startswith(path, rule.path))))"
    )
    for label_count, rules_by_host in rules_by_label_count.items():
        lookup = create_local_dataframe(
            urls.sparkSession,
            rules_by_host.items(),
            f"rule_host string, rules array<{_LISTED}>",
        )
        urls = urls.join(
            F.broadcast(lookup),
            F.substring_index("host", ".", -label_count) == F.col("rule_host"),
            "left",
        )
        urls = urls.withColumn("listed", best_rule).drop(*lookup.columns)
    return urls


def classify_urls(
    pages: DataFrame, listed: Sequence[ListedRule] = (), mined: Sequence[MinedRule] = ()
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` for each row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased. The path runs from
    there to the next ``?`` or ``#``. Both are empty if ``url`` is null or has no ``://``.

    The longest matching listed rule takes precedence, with ties going to block rules. If none matches, a URL is blocked
    when a mined rule matches; the first match is reported. Rows are classified independently, without a shuffle, so
    duplicate rows and ids need no special handling.
    """
    urls = pages.filter("page_id IS NOT NULL").selectExpr(
        "page_id", "coalesce(url, '') AS url"
    )
    parsed_urls = urls.select(
        "page_id",
        F.translate(
            F.regexp_extract("url", _PARTS, 1),
            string.ascii_uppercase,
            string.ascii_lowercase,
        ).alias("host"),
        F.regexp_extract("url", _PARTS, 2).alias("path"),
        F.get(
            find_combinations(_tokenize_url(), [rule.tokens for rule in mined]), 0
        ).alias("number"),
    )
    rule_lookup = [
        (index, " & ".join(sorted(rule.tokens)), rule.confidence)
        for index, rule in enumerate(mined)
    ]
    rule_lookup = create_local_dataframe(
        pages.sparkSession,
        rule_lookup,
        "number int, mined_rule string, confidence double",
    )
    return (
        _with_listed_rule(parsed_urls, listed)
        .join(F.broadcast(rule_lookup), "number", "left")
        .selectExpr(
            "page_id",
            "host",
            "path",
            "listed.rule",
            f"coalesce(listed.verdict, if(isnull(number), '{ALLOW}', '{BLOCK}')) AS verdict",
            "mined_rule",
            "confidence",
        )
    )
