from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from downdraft.llm.piece_lattice import INDEX_CHARS, PieceEncoder
from downdraft.llm.piece_model import (
    TOKENIZER_DIR_ENV_VAR,
    SPACE_MARK,
    load_piece_model,
)
from downdraft.llm.queries import PIECE_MODEL
from downdraft.llm.tokenization import decode_tokens, encode_texts
from downdraft.plans.staging import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    collect_sorted,
    words,
)


@pytest.fixture(scope="module")
def model_file() -> bytes:
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], PIECE_MODEL).read_bytes()


@pytest.fixture(scope="module")
def model():
    return load_piece_model(PIECE_MODEL)


@pytest.fixture(scope="module")
def texts(model) -> list[str]:
    rng, pieces = random.Random(7), list(model.ids)
    concatenated_pieces = ["".join(rng.choices(pieces, k=40)) for _ in range(150)]
    repeated_chars = [
        f"a{character * length}b" for character in " =a.\n" for length in range(1, 50)
    ]
    return [
        *concatenated_pieces,
        *repeated_chars,
        words(rng, 500),
        Path(__file__).read_text(),
        "  Ｆull  width ",
        *EDGE_CASE_TEXTS[1:],
    ]


def load_edited_model(model_file, model_dir, edit_proto):
    proto = ModelProto.FromString(model_file)
    edit_proto(proto)
    Path(model_dir, "edited.model").write_bytes(proto.SerializeToString())
    return load_piece_model("edited.model", str(model_dir)), SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    )


def test_token_ids_match_sentencepiece_and_round_trip(spark, model, model_file, texts):
    encoded_df = encode_texts(documents_from_texts(spark, texts), model)
    rows = collect_sorted(decode_tokens(encoded_df.drop("text"), model))
    assert [row.token_ids for row in rows] == SentencePieceProcessor(
        model_proto=model_file
    ).encode(texts)
    assert [row.text for row in rows] == texts
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)


def test_null_is_preserved_and_space_mark_does_not_round_trip(spark, model):
    null_row, space_mark_row = collect_sorted(
        encode_texts(documents_from_texts(spark, [None, f"a{SPACE_MARK}b"]), model)
    )
    assert (null_row.token_ids, null_row.n_tokens, null_row.round_trips) == (
        None,
        0,
        True,
    )
    assert not space_mark_row.round_trips


def test_oversized_word_and_subsequent_batches_match_sentencepiece(model, model_file):
    encoder = PieceEncoder(model)
    reference = SentencePieceProcessor(model_proto=model_file)
    long_word = "".join(random.Random(8).choices("etaonris", k=INDEX_CHARS + 999))
    for batch in (["the cat", long_word], ["the dog", "the cat"], ["the cat"]):
        assert encoder.encode(pa.array(batch)).to_pylist() == reference.encode(batch)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, model_file):
    rng = random.Random(9)
    reference = SentencePieceProcessor(model_proto=model_file)
    sequences = [
        [rng.randrange(rng.choice([4, 300, 32_000])) for _ in range(rng.randrange(8))]
        for _ in range(400)
    ]
    tokens_df = create_small_df(
        spark,
        enumerate([*sequences, [-1, None, 10**6], None]),
        "doc_id bigint, token_ids array<int>",
    )
    expected = [reference.decode(ids) for ids in [*sequences, [0, 0, 0]]]
    assert [row.text for row in collect_sorted(decode_tokens(tokens_df, model))] == [
        *expected,
        None,
    ]


def test_unigram_model_selects_highest_scoring_path(model_file, texts, tmp_path):
    def use_unigram_without_byte_fallback(proto):
        rng = random.Random(10)
        proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
            TrainerSpec.UNIGRAM,
            False,
        )
        del proto.pieces[3:259]
        for piece in proto.pieces[3:]:
            piece.score = -rng.randrange(2**10, 2**13) / 2**10

    model, reference = load_edited_model(
        model_file, tmp_path, use_unigram_without_byte_fallback
    )
    sample = [*texts[:150], "𐍈𐍈 stray 𐍈"]
    assert PieceEncoder(model).encode(pa.array(sample)).to_pylist() == reference.encode(
        sample
    )


def test_applies_model_normalisation_rules(model_file, texts, tmp_path):
    def enable_nfkc(proto):
        nfkc_proto = ModelProto.FromString(
            SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
        )
        proto.normalizer_spec.precompiled_charsmap = (
            nfkc_proto.normalizer_spec.precompiled_charsmap
        )
        proto.normalizer_spec.remove_extra_whitespaces = True

    model, reference = load_edited_model(model_file, tmp_path, enable_nfkc)
    assert PieceEncoder(model).encode(pa.array(texts)).to_pylist() == reference.encode(
        texts
    )


def test_rejects_model_with_user_defined_pieces(model_file, tmp_path):
    with pytest.raises(ValueError, match="user-defined"):
        load_edited_model(
            model_file,
            tmp_path,
            lambda proto: proto.pieces.add(piece="<sep>", type="USER_DEFINED"),
        )
