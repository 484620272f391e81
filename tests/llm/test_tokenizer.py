import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    assert_same,
    conflicting_columns,
    documents,
    read_table,
)
from viewledger.llm import queries, tokenizer
from viewledger.llm.piece_codec import Decoder, Encoder

fragments = st.sampled_from(
    [
        " ",
        "    ",
        "▁",
        "\n",
        "\r",
        "a",
        "aa",
        "the",
        "ing",
        "=",
        "--",
        "é",
        "<s>",
        "0",
        "😀",
        "語",
    ]
)
texts = st.text() | st.lists(fragments, max_size=60).map("".join)


@pytest.fixture(scope="module")
def model():
    return tokenizer.load_model()


@pytest.fixture(scope="module")
def codec(model):
    return Encoder(model), Decoder(model)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"),
        add_bos=True,
        add_eos=True,
    )


@settings(deadline=None, database=None, max_examples=200)
@given(batch=st.lists(texts, min_size=1, max_size=5))
def test_encoder_matches_sentencepiece(codec, library, batch):
    assert codec[0].encode(pa.array(batch)).to_pylist() == library.encode(
        batch, num_threads=1
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    batch=st.lists(
        st.lists(
            st.integers(0, 280)
            | st.sampled_from([1, 198, 172, 28705])
            | st.integers(0, 31999)
        ),
        max_size=5,
    )
)
def test_decoder_matches_sentencepiece(codec, library, batch):
    assert codec[1].decode(pa.array(batch, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in batch
    ]


def test_encoder_matches_sentencepiece_on_long_words_and_runs(codec, library):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=50_000))
    batch = [
        long_word,
        " " * 20_000 + "x",
        "=" * 20_001,
        "ab" * 128,
        "ab" * 127 + "a",
        "語" * 3000,
    ]
    assert codec[0].encode(pa.array(batch)).to_pylist() == library.encode(
        batch, num_threads=1
    )


def test_edge_case_rows_round_trip(spark, model, library):
    docs = documents(spark, EDGE_CASE_ROWS, **conflicting_columns("ids", "decoded"))
    result = tokenizer.decode(tokenizer.encode(docs, model), model).collect()
    assert_same(
        [(row.doc_id, row.ids, row.decoded) for row in result],
        [
            (doc_id, library.encode(text or ""), text or "")
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert_passed_through(result)


def test_handles_empty_table_and_invalid_token_ids(spark, model):
    assert tokenizer.encode(documents(spark, []), model).collect() == []
    invalid_ids_df = spark.sql(
        "FROM VALUES (NULL), (array(NULL, -1, 32000)) AS lists(ids)"
    )
    assert [
        row.decoded for row in tokenizer.decode(invalid_ids_df, model).collect()
    ] == ["", " ⁇ " * 3]


def test_text_is_encoded_once_when_token_ids_are_reused(spark, model):
    decoded_df = tokenizer.decode(
        tokenizer.encode(documents(spark, EDGE_CASE_ROWS), model).filter(
            "n_tokens > 2"
        ),
        model,
    )
    assert (
        decoded_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("coalesce(text")
        == 1
    )


def test_load_model_rejects_unsupported_model(tmp_path):
    (tmp_path / "empty.model").write_bytes(b"")
    with pytest.raises(ValueError, match="the BPE algorithm"):
        tokenizer.load_model("empty.model", tmp_path)


def test_query_digests_match_sentencepiece(spark, sample_dir, library):
    def build_expected_row(doc):
        ids = library.encode(doc["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    assert_same(
        queries.token_round_trip(spark, sample_dir).collect(),
        map(build_expected_row, read_table(sample_dir, "documents")),
    )
