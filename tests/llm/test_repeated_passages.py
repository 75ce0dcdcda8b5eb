import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from holdfast.llm import queries, suffix_sampling
from holdfast.llm.repeated_passages import remove_indexed_repeats, remove_repeats
from holdfast.llm.suffix_levels import SuffixLevels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_text,
    create_empty_documents,
    generate_text,
)


def brute_force_repeated_passages(texts: dict, length: int) -> dict:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\x01" * length
            seen.add(data[start : start + length])
        results[doc_id] = {
            "n_bytes": len(data),
            "n_removed": sum(removal_mask),
            "removed_spans": [
                {"start": run.start(), "end": run.end()}
                for run in re.finditer(b"\x01+", removal_mask)
            ],
            "kept_bytes": bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        }
    return results


def generate_repetitive_texts(length: int) -> dict:
    rng = random.Random(length)
    passage = generate_text(rng, 40)
    base_text = generate_text(rng, 90, "cc")
    boundary_text = generate_text(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 700,
        "\x00" * 300,
        "ab " * 200,
        base_text,
        base_text,
        *(mutate_text(rng, base_text, 2) for _ in range(5)),
    ]
    texts += [
        f"{generate_text(rng, 9, 'bb')} {passage[rng.randrange(60) :]} {generate_text(rng, 9, 'bb')}"
        for _ in range(25)
    ]
    texts += [
        boundary_text,
        boundary_text[:length],
        f"<{boundary_text[5 : length + 4]}>",
        boundary_text[: length // 2],
        boundary_text[length // 2 : length],
    ]
    return dict(zip(rng.sample(range(-40, 400), len(texts)), texts))


@pytest.mark.parametrize("length", [100, 13])
def test_removal_matches_brute_force(spark, any_limits, length):
    texts = generate_repetitive_texts(length)
    docs_df = documents(spark, texts)
    result_df = remove_repeats(
        docs_df.union(docs_df.filter("doc_id % 3 = 0")), length, batches=3
    )
    assert collect_by_id(result_df) == brute_force_repeated_passages(texts, length)


def test_handles_long_texts_and_large_ids(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 100_000)
    texts = {
        2**62 + 1: long_text + long_text[:5_000],
        2**62 + 2: "z" * 600_000,
        2**62 + 3: long_text[200_000:400_000],
    }
    assert collect_by_id(
        remove_repeats(documents(spark, texts))
    ) == brute_force_repeated_passages(texts, 100)


def test_frequent_prefix_is_indexed_at_most_twice_per_task(monkeypatch):
    monkeypatch.setattr(suffix_sampling, "PIECE_BYTES", 500)
    rng = random.Random(2)
    passage = generate_text(rng, 40)
    texts = [f"{generate_text(rng, 80, 'cc')} {passage}".encode() for _ in range(50)]
    sampled_batches = suffix_sampling.sample_suffixes(
        100, [pa.record_batch({"doc_id": range(50), "text": texts})]
    )
    rows = pa.Table.from_batches(sampled_batches).to_pylist()
    assert max(Counter(row["prefix"] for row in rows).values()) >= 50
    assert max(Counter(row["prefix"] for row in rows if row["is_first"]).values()) == 2


def test_index_merges_equal_sized_levels_and_recovers_on_reopen(spark, tmp_path):
    texts = dict(enumerate(generate_repetitive_texts(100).values()))
    docs_df = documents(spark, texts)
    index = SuffixLevels.create(spark, str(tmp_path), 100, shards=3)
    size_history = []
    for batch in range(4):
        index.add(docs_df.filter(f"doc_id div 10 = {batch}"))
        size_history.append(index.level_sizes)
    assert size_history == [[1], [2], [2, 1], [4]]
    assert len(list(tmp_path.glob("*/part=level"))) == 1

    # Write a truncated manifest to simulate a crash mid-write.
    (tmp_path / "manifests" / "00000005.json").write_text('{"length": 1')
    reopened = SuffixLevels(spark, str(tmp_path))
    with pytest.raises(ValueError, match="already reaches"):
        reopened.add(docs_df)
    reopened.add(docs_df.filter("doc_id >= 40"))
    assert reopened.level_sizes == [4, 1]
    expected = {
        doc_id: result
        for doc_id, result in brute_force_repeated_passages(texts, 100).items()
        if doc_id >= 40
    }
    assert (
        collect_by_id(remove_indexed_repeats(docs_df, reopened, from_id=40)) == expected
    )


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeats(create_empty_documents(spark)).collect() == []


def test_query_matches_brute_force(spark, medium_data, sample_texts):
    expected = brute_force_repeated_passages(sample_texts, 100)
    for result in expected.values():
        result["n_spans"] = len(result.pop("removed_spans"))
        result["kept_sha256"] = hashlib.sha256(result.pop("kept_bytes")).hexdigest()
    assert collect_by_id(queries.repeated_passages(spark, medium_data)) == expected
