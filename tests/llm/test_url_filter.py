"""Tests for URL filtering and rule mining. All URLs are synthetic."""

import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.llm import combination_index, queries, url_filter
from holdfast.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    MinedRule,
    classify_urls,
    mine_rules,
)
from tests.llm.corpus import collect_by_id, with_conflicting_columns
from tests.support import (
    create_dataframe,
    records,
    get_shuffle_row_counts,
    read_arrow_table,
)


def pages(spark, urls):
    rows = [{"page_id": n, "url": url, "host": "extra"} for n, url in enumerate(urls)]
    return with_conflicting_columns(
        create_dataframe(
            spark, [*rows, *rows[:2], {}], "page_id long, url string, host string"
        )
    )


def create_labelled_urls(spark, pairs):
    return create_dataframe(
        spark,
        [{"url": url, "blocked": blocked} for url, blocked in pairs],
        "url string, blocked boolean",
    )


def listed_by_brute_force(url: str | None) -> dict:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matches = [
        r
        for r in queries.LISTED_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    longest = max(matches, key=lambda rule: len(rule.host + rule.path), default=None)
    verdict = longest.verdict if longest else ALLOW
    return {
        "host": host,
        "path": path,
        "rule": longest and longest.host + longest.path,
        "verdict": verdict,
    }


def brute_force_rules(paths: list[list[str]], is_spam: list[bool]) -> dict:
    totals, support = Counter(), Counter()
    for path, spam in zip(paths, is_spam):
        for tokens in (
            frozenset(subset)
            for size in (1, 2, 3)
            for subset in itertools.combinations(path, size)
        ):
            totals[tokens] += 1
            support[tokens] += spam
    confidence = {
        tokens: n / totals[tokens]
        for tokens, n in support.items()
        if n >= 10 and n / totals[tokens] >= 0.9
    }
    minimal = [
        tokens
        for tokens in confidence
        if not any(
            s < tokens and confidence[s] >= confidence[tokens] for s in confidence
        )
    ]
    return {tokens: (support[tokens], confidence[tokens]) for tokens in minimal}


def index_by_tokens(rules: list[MinedRule]) -> dict:
    return {frozenset(rule.tokens): rule[1:] for rule in rules}


def test_listed_rules_match_brute_force(spark):
    hosts = [
        "",
        "com",
        "A.Example.COM",
        "www.example.com",
        "x.www.example.com",
        "notexample.com",
        "É.net",
        "a.net:80",
    ]
    suffixes = [
        "",
        "/",
        "/en/",
        "/EN/",
        "/en",
        "/es/x?y#z",
        "?a=/en/",
        "#/fr/",
        "/fr/\n://b.com/",
    ]
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        f"x://{'a.' * 50_000}net/es/{'b' * 100_000}",
        "a/b?to=http://c.com/",
    ]
    urls += [f"https://{host}{suffix}" for host in hosts for suffix in suffixes]
    actual = collect_by_id(
        classify_urls(pages(spark, urls), queries.LISTED_RULES).drop(
            "mined_rule", "confidence"
        )
    )
    assert actual == dict(enumerate(map(listed_by_brute_force, urls)))


def test_mined_rules_match_brute_force_and_generalize_to_unseen_urls(spark):
    rng = random.Random(1)
    vocabulary = [
        "free",
        "casino",
        "pills",
        "cheap",
        "news",
        "shop",
        "blog",
        "wiki",
        "top",
    ]
    paths = [rng.sample(vocabulary, 3) for _ in range(900)]
    urls = [
        f"http://site.org/{'-'.join(path).title()}/{n}" for n, path in enumerate(paths)
    ]
    is_spam = ["casino" in path or {"cheap", "pills"} <= set(path) for path in paths]
    train = list(zip(urls[:600], is_spam))
    rules = mine_rules(
        create_labelled_urls(
            spark, [*train, *train[:50], (None, True), (urls[0], None)]
        )
    )
    assert index_by_tokens(rules) == brute_force_rules(paths[:600], is_spam)
    verdicts = collect_by_id(classify_urls(pages(spark, urls[600:]), mined=rules))
    assert [verdicts[n]["verdict"] == BLOCK for n in range(300)] == is_spam[600:]


def test_mining_finds_all_rules_for_mixed_length_urls(spark):
    rng = random.Random(2)
    vocabulary = list(map("".join, itertools.product("abcdef", repeat=2)))
    paths = [rng.sample(vocabulary, rng.choice([4, 8, 12, 13, 20])) for _ in range(300)]
    is_spam = [{"aa", "bb", "cc"} <= set(path) or rng.random() < 0.6 for path in paths]
    urls = [f"http://{'/'.join(path)}/{n}" for n, path in enumerate(paths)]
    expected = brute_force_rules(paths, is_spam)
    assert frozenset(["aa", "bb", "cc"]) in expected
    assert (
        index_by_tokens(mine_rules(create_labelled_urls(spark, zip(urls, is_spam))))
        == expected
    )


def test_exceeding_combination_limit_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MOST_COMBINATIONS", 4)
    with pytest.raises(ValueError, match="raise the minimum support"):
        mine_rules(
            create_labelled_urls(
                spark, [(f"http://a/b/c/{n}", True) for n in range(20)]
            )
        )


@given(
    st.lists(st.lists(st.integers(0, 6), min_size=1, max_size=3, unique=True)),
    st.lists(st.lists(st.integers(0, 8), unique=True)),
)
def test_combination_index_lookup_matches_brute_force(combinations, sets):
    expected = [
        [n for n, combination in enumerate(combinations) if {*combination} <= {*tokens}]
        for tokens in sets
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(combination_index, "CHECKS_AT_ONCE", 5)
        sliced = pa.array([[1, 2], *sets], pa.list_(pa.int32()))[1:]
        assert (
            combination_index.CombinationIndex(combinations).lookup(sliced).to_pylist()
            == expected
        )


def test_rows_are_classified_independently_without_shuffle(spark):
    df = spark.range(1).selectExpr(
        "7L AS page_id", "stack(3, 'x://a.com/', 'x://b.net/fr/', 'x://c/bet') AS url"
    )
    classified_df = classify_urls(
        df, queries.LISTED_RULES, [MinedRule(("bet",), 12, 0.95)]
    )
    expected = [("com/", ALLOW), ("net/fr/", BLOCK), (None, BLOCK)]
    assert [
        (row["rule"], row["verdict"]) for row in records(classified_df, "host")
    ] == expected
    assert get_shuffle_row_counts(classified_df) == []


def test_long_urls_with_identical_tokens_are_mined_in_bounded_time(spark):
    tokens = "/".join(map("".join, itertools.product("abcdefgh", repeat=2)))
    pairs = [(f"http://{tokens}/{n}", True) for n in range(40)] + [
        (f"http://fine/{n}", False) for n in range(40)
    ]
    assert {rule[1:] for rule in mine_rules(create_labelled_urls(spark, pairs))} == {
        (40, 1.0)
    }


def test_listed_rules_override_mined_rules_and_block_wins_ties(spark):
    listed = [
        ListedRule(ALLOW, "a.org", "/"),
        ListedRule(ALLOW, "b.org", "/"),
        ListedRule(BLOCK, "org", "/xy"),
    ]
    urls = ["http://a.org/casino", "http://c.org/casino", "http://b.org/xy"]
    actual = records(
        classify_urls(
            pages(spark, urls), listed, [MinedRule(("casino",), 12, 0.95)]
        ).distinct(),
        "page_id",
    )
    expected = [
        ("a.org/", ALLOW, "casino"),
        (None, BLOCK, "casino"),
        ("org/xy", BLOCK, None),
    ]
    assert [
        (row["rule"], row["verdict"], row["mined_rule"]) for row in actual
    ] == expected


def test_empty_tables(spark):
    assert mine_rules(create_labelled_urls(spark, [])) == []
    assert classify_urls(pages(spark, []), queries.LISTED_RULES).collect() == []


def test_url_verdicts_use_only_listed_rules_when_urls_do_not_predict_labels(
    spark, medium_data
):
    rows = read_arrow_table(medium_data, "pages").to_pylist()
    expected = {row["page_id"]: listed_by_brute_force(row["url"]) for row in rows}
    assert (
        collect_by_id(
            queries.url_verdicts(spark, medium_data).drop("mined_rule", "confidence")
        )
        == expected
    )
