import random
import re

import numpy as np
import pytest

from holdfast.llm import decontamination, suffix_array
from holdfast.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_empty_documents,
    generate_text,
)
from tests.support import column, create_dataframe, records


def split(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def benchmark(spark, items):
    rows = [
        {"item_id": item_id, "text": text, "doc_id": "extra"} for item_id, text in items
    ]
    return create_dataframe(spark, rows, "item_id long, text string, doc_id string")


def brute_force_contamination(text: str | None, items, window: int) -> dict:
    words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split(item_text)) for item_id, item_text in items
    ):
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if width
        }
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + width]) in ngrams
        ):
            hit_positions.update(range(start, start + width))
            matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "item_ids": item_ids,
        "contaminated": bool(hit_positions),
    }


def generate_small_vocab_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(["a", "B,", "b", "é"], k=n_words))


@pytest.mark.parametrize("packed_bits", [21, 0])
def test_suffixes_are_sorted(monkeypatch, packed_bits):
    monkeypatch.setattr(suffix_array, "PACKED_BITS", packed_bits)
    for symbols in (
        [0],
        [0] * 63 + [1],
        [*random.Random(1).choices(range(3), k=300)] * 2 + [3],
    ):
        expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
        assert suffix_array.sort_suffixes(np.array(symbols)).tolist() == expected


@pytest.mark.parametrize(("block_bytes", "shard_bytes"), [(2**23, 2**22), (150, 200)])
def test_contamination_matches_brute_force(
    spark, monkeypatch, block_bytes, shard_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    rng = random.Random(2)
    items = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a " * 20,
                *(
                    generate_small_vocab_text(rng, n_words)
                    for n_words in (4, 6, 7, 8, 25, 25)
                ),
            ],
            5,
        )
    )
    items += [
        items[-1],
        (10, generate_small_vocab_text(rng, 9)),
        (None, generate_small_vocab_text(rng, 5)),
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a " * 50,
                *(generate_small_vocab_text(rng, rng.randrange(60)) for _ in range(80)),
            ]
        )
    )
    docs_df = documents(spark, texts)
    result_df = find_contamination(
        docs_df.union(docs_df), benchmark(spark, items), window=7
    ).drop("matches")
    assert collect_by_id(result_df) == {
        doc_id: brute_force_contamination(text, items, 7)
        for doc_id, text in texts.items()
    }
    assert result_df.count() == len(texts)


def test_longest_match_lengths_and_positions_match_brute_force(spark):
    rng = random.Random(3)
    texts = {n: generate_small_vocab_text(rng, 30) for n in range(12)} | {20: None}
    item_text = f"{generate_small_vocab_text(rng, 15)} unseen a"
    expected, item_words = [], split(item_text)
    for item_start in range(len(item_words)):
        matches = [
            (-length, doc_id, start)
            for doc_id, words in zip(texts, map(split, texts.values()))
            for length in range(1, len(item_words) - item_start + 1)
            for start in range(len(words))
            if words[start : start + length]
            == item_words[item_start : item_start + length]
        ]
        expected += [
            ["1", item_start, -length, doc_id, start]
            for length, doc_id, start in sorted(matches)[:1]
        ]
    matches = records(
        find_longest_matches(
            documents(spark, texts), benchmark(spark, [(1, item_text)])
        ),
        "item_start",
    )
    assert [list(row.values()) for row in matches] == expected


def test_locates_match_at_end_of_long_text_and_drops_document(spark):
    rng = random.Random(4)
    item_words = [f"q{n}" for n in range(30)]
    texts = {
        1: f"{generate_text(rng, 150_000)} {' '.join(item_words[5:22])}",
        2: " ".join(item_words[:9]),
        3: " ".join(item_words[9:18]),
    }
    docs_df = documents(spark, texts).coalesce(1)
    benchmark_df = benchmark(spark, [(7, " ".join(item_words))])
    expected_match = {"start": 150_000, "length": 17, "item_id": "7", "item_start": 5}
    assert column(find_contamination(docs_df, benchmark_df), "matches", "doc_id") == [
        [expected_match],
        [],
        [],
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (clean_df.columns, column(clean_df, "doc_id", "doc_id")) == (
        docs_df.columns,
        [2, 3],
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            create_empty_documents(spark), benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert column(
        find_contamination(documents(spark, {1: "a"}), benchmark(spark, [])),
        "contaminated",
    ) == [False]
