"""Piece vocabularies of SentencePiece model files."""

from __future__ import annotations

import math
from dataclasses import dataclass

import sentencepiece

#: SentencePiece writes a space as this character.
SPACE_MARK = "▁"
#: Offset of the rank law below: the first pieces are nearly equally likely.
RANK_OFFSET = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Natural-log probabilities of the pieces.

    ``pieces`` holds ordinary pieces by text, ``byte_pieces`` the 256 pieces that
    spell any other character byte by byte; values are (id, log probability).
    """

    pieces: dict[str, tuple[int, float]]
    byte_pieces: list[tuple[int, float]]
    longest: int
    reach: dict[str, int]  # length of the longest piece by its first two characters


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a model file that has byte pieces.

    Unigram models store log probabilities. BPE models store only the order of
    their merges, 0, -1, -2 and so on; a piece of rank r then gets a probability
    in proportion to 1 / (r + RANK_OFFSET), as word frequencies fall. Byte pieces
    share the weight of one piece of the last rank. Pieces of spaces only are left
    out: text is cut into words first.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)}
    scores = {
        i: model.get_score(i) for i in ids if i not in special and (model.id_to_piece(i).strip(SPACE_MARK) or model.id_to_piece(i) == SPACE_MARK)
    }
    bytes_at = [i for i in ids if model.is_byte(i)]
    if len(bytes_at) != 256:
        raise ValueError(f"{model_file} has no byte pieces, so it cannot spell every text")
    ranked = all(s == int(s) for s in scores.values())
    weights = {i: 1 / (RANK_OFFSET - s) if ranked else math.exp(s) for i, s in scores.items()}
    byte_weight = min(weights.values()) / 256
    total = math.log(sum(weights.values()) + 256 * byte_weight)
    pieces = {model.id_to_piece(i): (i, math.log(w) - total) for i, w in weights.items()}
    reach: dict[str, int] = {}
    for piece in pieces:
        reach[piece[:2]] = max(len(piece), reach.get(piece[:2], 0))
    return Vocabulary(pieces, [(i, math.log(byte_weight) - total) for i in bytes_at], max(map(len, pieces)), reach)
