"""Encode text to SentencePiece token IDs and decode it back, in batches and without a shuffle."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downdraft.llm.batches import apply_in_batches
from downdraft.llm.corpus import TempColumnScope
from downdraft.llm.piece_lattice import PieceEncoder
from downdraft.llm.piece_model import PieceModel

BATCH_BYTES = 3 * 2**20


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each text, adding ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores it).

    No BOS or EOS tokens are added. An empty text has no tokens. A null text has null IDs, a count of 0
    and round-trips. A text does not round-trip if the model rewrites it, as every model does for a
    literal U+2581, the SentencePiece whitespace marker. Rows are encoded independently.
    """
    encoder = PieceEncoder(model)

    def encode_and_verify(texts: pa.Array) -> dict[str, pa.Array]:
        token_ids = encoder.encode(texts)
        return {
            "token_ids": token_ids,
            "round_trips": pc.equal(model.decode(token_ids), texts).fill_null(True),
        }

    scope = TempColumnScope(docs)
    schema = "token_ids array<int>, round_trips boolean"
    encoded = scope.add(
        apply_in_batches(
            encode_and_verify,
            schema,
            F.make_valid_utf8("text"),
            batch_bytes=BATCH_BYTES,
        )
    )
    n_tokens = F.coalesce(F.array_size(encoded.token_ids), F.lit(0)).cast("bigint")
    return scope.result(
        token_ids=encoded.token_ids, n_tokens=n_tokens, round_trips=encoded.round_trips
    )


def decode_tokens(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into ``text``, replacing the column if it exists.

    Null decodes to null and an empty array to an empty string. Control tokens are skipped,
    out-of-vocabulary IDs decode to the model's unknown-token marker, and each invalid UTF-8 byte to U+FFFD.
    """
    decoded = apply_in_batches(
        lambda token_ids: {"text": model.decode(token_ids)}, "text string", "token_ids"
    )
    return df.withColumn("text", decoded.text)
