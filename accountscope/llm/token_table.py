"""Token ids of whole texts, with each distinct piece of text encoded once per worker.

A text is cut where no token can cross: before a space that follows another
character.  Token ids of the pieces are looked up in a table, and the tokenizer runs
only on pieces that the table lacks.  The result equals encoding the whole text.
Tables live as long as the Python worker and take up to ``max_pieces`` pieces, which
bounds their memory.  Pieces met later are encoded each time they occur.
"""

from __future__ import annotations

import re
from array import array

#: Longer pieces are not kept.
MAX_PIECE_CHARS = 200

MARK = "▁"  # what sentencepiece writes for a space

_TABLES: dict[tuple[str, int], PieceTable] = {}


class PieceTable(dict):
    """Piece -> token ids as little-endian unsigned 32-bit integers, filled as pieces are met."""

    max_pieces = 300_000

    def split(self, text: str) -> list[str]:
        raise NotImplementedError

    def encode(self, piece: str) -> list[int]:
        raise NotImplementedError

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.encode(piece)).tobytes()
        if len(self) < self.max_pieces and len(piece) <= MAX_PIECE_CHARS:
            self[piece] = ids
        return ids

    def token_bytes(self, text: str | None) -> bytes:
        """Ids of a whole text; null counts as empty."""
        return b"".join(map(self.__getitem__, self.split(text))) if text else b""


class SentencePieceTable(PieceTable):
    """For sentencepiece models whose pieces hold the space mark only in front.

    A piece stands for itself with one space before it, which the library adds on its
    own.  Models with pieces that continue after a space are rejected.
    """

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = (self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size()))
        if any(MARK in name.lstrip(MARK) for name in names) or self.processor.encode("a  b ") == self.processor.encode("a b"):
            raise ValueError("this sentencepiece model has pieces that cross words, or drops spaces")
        self._mark = self.processor.piece_to_id(MARK)

    def split(self, text: str) -> list[str]:
        text = text.replace(MARK, " ")
        if text[0] != " " and "  " not in text:
            return text.split(" ")
        return [run[1:] for run in re.findall(" +[^ ]*", " " + text)]

    def encode(self, piece: str) -> list[int]:
        return self.processor.encode(piece) if piece else [self._mark]


def worker_table(kind: type[PieceTable], model: bytes) -> PieceTable:
    """The table of this Python worker, kept between tasks."""
    key = (kind.__name__, hash(model))
    if key not in _TABLES:
        _TABLES[key] = kind(model)
    return _TABLES[key]


def read_model(path: str) -> bytes:
    """A tokenizer's file, read where the job starts; tasks get its content."""
    with open(path, "rb") as file:
        return file.read()
