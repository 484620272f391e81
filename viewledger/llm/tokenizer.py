"""Encode documents to SentencePiece ids and back, matching the sentencepiece library exactly. Requires no shuffle."""

import hashlib
import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from viewledger.llm.arrays import flatten_lists, struct_array
from viewledger.llm.frames import make_arrow_udf, text_or_empty, with_struct_fields
from viewledger.llm.piece_codec import Decoder, Encoder
from viewledger.llm.piece_model import PieceModel


def load_model(
    name: str = "piece_bpe_32k.model", model_dir: str | None = None
) -> PieceModel:
    """Load a model from `model_dir`, which defaults to the TOKENIZER_DIR environment variable.

    Only the submitting machine needs the file.
    """
    return PieceModel.load(str(Path(model_dir or os.environ["TOKENIZER_DIR"]) / name))


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add `ids`, the token ids of the full text wrapped in BOS and EOS, and their count, `n_tokens`.

    Null or empty text encodes to just BOS and EOS. Ties in merge rank are resolved leftmost first. Every row is
    encoded independently, including duplicates. Existing columns with the output names are replaced. Empty input
    returns no rows.
    """
    encoder = Encoder(model)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return struct_array(ids=ids, n_tokens=ids.value_lengths())

    return with_struct_fields(
        docs,
        make_arrow_udf(encode_batch, "ids array<int>, n_tokens long")(text_or_empty()),
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add `decoded`, the text of `ids`. Control ids are skipped, and each invalid UTF-8 byte becomes U+FFFD.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids decode as the unknown token. An
    existing `decoded` column is replaced. Empty input returns no rows.
    """
    decoder = Decoder(model)
    decode_udf = make_arrow_udf(
        lambda ids: struct_array(decoded=decoder.decode(ids)), "decoded string"
    )
    return with_struct_fields(df, decode_udf("ids"))


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Like `encode` followed by `decode`, to validate a corpus in one pass. Outputs a digest instead of the ids.

    Adds `n_tokens`, `ids_sha256` (of the ids as little-endian 32-bit integers) and `decoded`.
    """
    encoder, decoder = Encoder(model), Decoder(model)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        flat_ids, offsets = flatten_lists(ids)
        digests = [
            hashlib.sha256(flat_ids[start:end].astype("<u4")).hexdigest()
            for start, end in pairwise(offsets)
        ]
        return struct_array(
            n_tokens=ids.value_lengths(),
            ids_sha256=pa.array(digests),
            decoded=decoder.decode(ids),
        )

    schema = "n_tokens long, ids_sha256 string, decoded string"
    return with_struct_fields(
        docs, make_arrow_udf(round_trip_batch, schema)(text_or_empty())
    )
