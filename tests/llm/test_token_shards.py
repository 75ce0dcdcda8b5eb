import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm import queries, tokenization
from holdfast.llm.token_shards import TokenShards, write_token_shards
from holdfast.llm.tokenization import TextEncoder, WordEncoder
from holdfast.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_empty_documents,
    generate_text,
    get_tokenizer_path,
)
from tests.support import column, records

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def encode_texts(texts, tokenizer_name=WORD_BPE) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def definition(tokenizer_name: str) -> str:
    return Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).to_str()


@pytest.mark.parametrize(
    ("length", "largest"), [(0, 1), (1, 0), (512, 3), (513, 70_000), (3_000, 40)]
)
def test_wavelet_matrix_queries_match_numpy(length, largest):
    values = (
        np.random.default_rng(length).integers(0, largest + 1, length).astype(np.uint32)
    )
    matrix = WaveletMatrix.of(values)
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    for value in {*values[:20].tolist(), 0, largest + 1, 2**20, -1}:
        assert (
            matrix.occurrences(value).tolist()
            == np.flatnonzero(values == value).tolist()
        )
        assert matrix.count(value) == (values == value).sum()


def test_word_encoder_matches_text_encoder(monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_WORDS", 50)
    word_encoder = WordEncoder(definition(WORD_BPE))
    text_encoder = TextEncoder(definition(WORD_BPE))
    edge_cases = st.sampled_from(
        [
            " ",
            "\n",
            "\x0b",
            "\x1c",
            "\x85",
            "\u0301",
            "'s",
            "Σ",
            "<|endoftext|>",
            "\u2003",
        ]
    )
    edge_cases |= st.sampled_from(
        [
            "<|ENDOFTEXT|>",
            "'S",
            "Ab",
            "x",
            ".",
            "=",
            "\u0338",
            "?!",
            "İ",
            "J\u030c",
            "T\u0344",
        ]
    )

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(st.lists(edge_cases | st.text(max_size=4)).map("".join), min_size=1)
    )
    def assert_encodings_match(texts):
        texts = pa.array([text.encode() for text in texts])
        for actual, expected in zip(
            word_encoder.encode(texts), text_encoder.encode(texts)
        ):
            assert actual.tolist() == expected.tolist()

    assert_encodings_match()


def test_plain_words_use_fast_path_and_match_tokenizer(monkeypatch):
    rng = random.Random(2)
    letters = [c for c in map(chr, range(0x520)) if c.isalpha()]
    words = [
        "".join(rng.choices(letters, k=3)) + rng.choice(["", ".", ",", "?!", "'s"])
        for _ in range(20_000)
    ]
    encoder = WordEncoder(definition(WORD_BPE))
    plain_text = "Größe été Ñandú слово"
    assert [[*encoder.encode(pa.array([" ".join(words)]))[0], 2]] == encode_texts(
        [" ".join(words)]
    )
    monkeypatch.setattr(encoder, "_encode_words", pytest.fail)
    assert [[*encoder.encode(pa.array([plain_text]))[0], 2]] == encode_texts(
        [plain_text]
    )


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(definition(BYTE_BPE))


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_shards_round_trip_and_support_token_lookup(spark, tmp_path, name):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, 80) for _ in range(30)),
    ]
    docs_df = documents(spark, {7 * n - 20: text for n, text in enumerate(texts)})
    docs_df = docs_df.union(docs_df.filter("doc_id = -20"))
    write_token_shards(
        docs_df,
        str(tmp_path),
        get_tokenizer_path(name),
        2,
        word_by_word=name == WORD_BPE,
        shard_bytes=2_000,
    )
    shards = TokenShards(spark, str(tmp_path))
    expected = encode_texts([texts[0], *texts], name)
    token_stream = np.concatenate(expected)

    assert len(list(tmp_path.glob("shards/*.zstd.parquet"))) > 5
    actual = records(shards.documents(), "start")
    assert [
        np.frombuffer(row["token_bytes"], "<u4").tolist() for row in actual
    ] == expected
    assert [row["start"] for row in actual] == np.cumsum([0, *map(len, expected)])[
        :-1
    ].tolist()
    assert (
        shards.count(int(token_stream[500]))
        == (token_stream == token_stream[500]).sum()
    )
    eos_positions = [
        {"position": row["start"] + row["n_tokens"] - 1, "doc_id": row["doc_id"]}
        for row in actual
    ]
    assert records(shards.occurrences(2), "position") == eos_positions
    n_tokens = len(token_stream)
    for start, stop in [
        (3, 9),
        (n_tokens - 3_000, n_tokens + 5),
        (n_tokens, n_tokens + 1),
    ]:
        assert (
            column(shards.tokens(start, stop), "token_id", "position")
            == token_stream[start:stop].tolist()
        )


def test_empty_corpus_has_no_tokens(spark, tmp_path):
    shards = write_token_shards(
        create_empty_documents(spark), str(tmp_path), get_tokenizer_path(WORD_BPE), 2
    )
    assert (shards.documents().count(), shards.count(2)) == (0, 0)


def test_query_matches_tokenizer(spark, medium_data, sample_texts):
    expected, start = [], 0
    for doc_id, token_ids in sorted(
        zip(sample_texts, encode_texts(sample_texts.values()))
    ):
        checksum = zlib.crc32(np.array(token_ids, "<u4").tobytes())
        expected.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(token_ids),
                "ids_crc32": checksum,
            }
        )
        start += len(token_ids)
    assert records(queries.token_shards(spark, medium_data), "doc_id") == expected
