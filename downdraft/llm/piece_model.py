"""Load the vocabulary of a SentencePiece model, normalise input text, and decode piece ids."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from downdraft.llm.batches import list_array, sizes_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_PieceType = ModelProto.SentencePiece
_UNDECODABLE_BYTE = re.compile(r"[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceModel:
    """A BPE or unigram model. Pieces are stored with plain spaces instead of ``SPACE_MARK``.

    ``ids`` maps the pieces that can match text to their ids, and ``surfaces`` holds each id's decoded bytes.
    ``normaliser`` is the serialised model, set only if normalisation does more than prepend a space.
    """

    is_bpe: bool
    ids: dict[str, int]
    scores: list[float]
    surfaces: pa.Array
    byte_ids: list[int]
    unknown_id: int
    adds_space: bool
    trims_spaces: bool
    normaliser: bytes | None

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Normalise texts for matching against the vocabulary. Nulls become empty strings."""
        texts = texts.cast(pa.string()).fill_null("")
        if self.normaliser:
            normalised = SentencePieceProcessor(model_proto=self.normaliser).normalize(
                texts.to_pylist()
            )
            texts = pa.array(normalised, pa.string())
        elif self.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
            )
        return pc.replace_substring_regex(texts, SPACE_MARK, " ")

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null or out-of-range ids are treated as the unknown piece."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        offsets = sizes_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(list_array(offsets, self.surfaces.take(ids)), b"")
        if self.adds_space or self.trims_spaces:
            without_prefix = pc.binary_replace_slice(joined, 0, 1, b"")
            joined = pc.if_else(
                self._starts_with_mark(ids, offsets), without_prefix, joined
            )
        return pc.if_else(sequences.is_valid(), _decode_utf8(joined), None)

    def _starts_with_mark(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the sequences that start with the encoder's dummy prefix space, ignoring control ids."""
        has_leading_space = pc.starts_with(self.surfaces, " ").to_numpy(
            zero_copy_only=False
        )
        has_leading_space[[self.unknown_id, *self.byte_ids]] = False
        non_control_positions = np.append(
            np.flatnonzero((pc.binary_length(self.surfaces).to_numpy() > 0)[ids]),
            len(ids),
        )
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        return (first_positions < offsets[1:]) & has_leading_space[
            np.append(ids, self.unknown_id)[first_positions]
        ]


def load_piece_model(filename: str, model_dir: str | None = None) -> PieceModel:
    """Load a model file. A relative filename is resolved against ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    model_bytes = Path(
        model_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), filename
    ).read_bytes()
    proto = ModelProto.FromString(model_bytes)
    trainer_spec = proto.trainer_spec
    normalizer_spec = proto.normalizer_spec
    pieces = list(enumerate(proto.pieces))
    if (
        trainer_spec.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
        or trainer_spec.treat_whitespace_as_suffix
    ):
        raise ValueError(
            f"{filename} is not a BPE or unigram model with spaces before words"
        )
    if any(
        piece.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
        for _, piece in pieces
    ):
        raise ValueError(
            f"{filename} has user-defined or unused pieces, which are not supported"
        )
    surfaces = [_decode_piece(piece, trainer_spec.unk_surface) for _, piece in pieces]
    return PieceModel(
        is_bpe=trainer_spec.model_type == TrainerSpec.BPE,
        ids={
            surfaces[piece_id].decode(): piece_id
            for piece_id, piece in pieces
            if piece.type == _PieceType.NORMAL
        },
        scores=[piece.score for _, piece in pieces],
        surfaces=pa.array(surfaces),
        byte_ids=sorted(
            (piece_id for piece_id, piece in pieces if piece.type == _PieceType.BYTE),
            key=surfaces.__getitem__,
        ),
        unknown_id=next(
            piece_id for piece_id, piece in pieces if piece.type == _PieceType.UNKNOWN
        ),
        adds_space=normalizer_spec.add_dummy_prefix,
        trims_spaces=normalizer_spec.remove_extra_whitespaces,
        normaliser=(
            model_bytes
            if normalizer_spec.precompiled_charsmap
            or normalizer_spec.remove_extra_whitespaces
            else None
        ),
    )


def _decode_piece(piece: ModelProto.SentencePiece, unknown_surface: str) -> bytes:
    if piece.type == _PieceType.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    special_surfaces = {_PieceType.CONTROL: "", _PieceType.UNKNOWN: unknown_surface}
    return special_surfaces.get(
        piece.type, piece.piece.replace(SPACE_MARK, " ")
    ).encode()


def _decode_utf8(texts: pa.Array) -> pa.Array:
    """Decode UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (text.decode(errors="surrogateescape") for text in texts.to_pylist())
        return pa.array(
            [
                _UNDECODABLE_BYTE.sub("\N{REPLACEMENT CHARACTER}", text)
                for text in escaped
            ],
            pa.string(),
        )
