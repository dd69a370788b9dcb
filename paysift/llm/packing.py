"""Packing examples into training sequences under several limits at once.

A sequence has room for tokens, segments and loss-bearing tokens. Each step adds the waiting
example that fits and whose needs, as shares of the limits, have the largest dot product with
the room left. When none fits, one is cut to fill the sequence. Sequences that end short are
dealt out to lengths that are powers of two, so that nothing is padded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from paysift.llm.rows import table, texts_of
from paysift.llm.tokens import TokenIds, default_ranks_file

END_OF_DOCUMENT = 1

PLACED = "start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """Part of an example. Its last `loss` tokens bear loss, as an answer follows its prompt."""

    example: object
    start: int
    ids: np.ndarray
    loss: int
    tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        loss = max(0, length - (len(self.ids) - self.loss))
        return (
            self._replace(ids=self.ids[:length], loss=loss),
            self._replace(start=self.start + length, ids=self.ids[length:], loss=self.loss - loss),
        )


class Packer:
    """Packs pieces as they come, with at most `waiting` at hand."""

    def __init__(self, tokens: int = 2048, segments: int = 128, loss: int | None = None, waiting: int = 512):
        self.limits = np.array([tokens, segments, loss or tokens], float)
        self.waiting = waiting
        self.pieces: list[Piece | None] = []
        self.needs = np.zeros((0, 3))

    def _take(self, k: int) -> Piece:
        piece, self.pieces[k] = self.pieces[k], None
        self.needs[k] = np.inf
        return piece

    def _sequence(self) -> list[Piece]:
        room, out = self.limits.copy(), []
        while room.min() > 0:
            fits = (self.needs <= room).all(axis=1)
            if fits.any():
                match = np.where(fits, np.where(fits[:, None], self.needs, 0) @ (room / self.limits**2), -1)
                out.append(self._take(int(match.argmax())))
            else:
                sizes = np.where(np.isfinite(self.needs[:, 0]), self.needs[:, 0], -1)
                if not len(sizes) or sizes.max() < 0:
                    break
                k = int(sizes.argmax())
                piece = self.pieces[k]
                length = int(min(room[0], room[2] + len(piece.ids) - piece.loss, len(piece.ids) - 1))
                if length < 1:
                    break
                head, rest = piece.cut(length)
                out.append(head)
                self.pieces[k], self.needs[k] = rest, (len(rest.ids), 1, rest.loss)
            room -= (len(out[-1].ids), 1, out[-1].loss)
        return out

    def _without_padding(self, pieces: list[Piece]) -> Iterator[list[Piece]]:
        left = sum(len(piece.ids) for piece in pieces)
        if left == self.limits[0]:
            yield pieces
            return
        pieces = pieces[::-1]
        while left:
            size = room = 1 << (left.bit_length() - 1)
            out = []
            while room:
                piece = pieces.pop()
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    pieces.append(rest)
                out.append(piece)
                room -= len(piece.ids)
            yield out
            left -= size

    def _flush(self, keep: int) -> Iterator[list[Piece]]:
        self.needs = np.array([(len(p.ids), 1, p.loss) for p in self.pieces], float).reshape(-1, 3)
        left = len(self.pieces)
        while left > keep and (pieces := self._sequence()):
            yield from self._without_padding(pieces)
            left = int(np.isfinite(self.needs[:, 0]).sum())
        self.pieces = [piece for piece in self.pieces if piece is not None]

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Sequences of pieces; every token of every piece is in exactly one."""
        tokens, most_loss = int(self.limits[0]), int(self.limits[2])
        for piece in pieces:
            while len(piece.ids) > tokens:
                length = min(tokens, most_loss + len(piece.ids) - piece.loss)
                head, piece = piece.cut(length)
                if length == tokens:
                    yield [head]
                else:
                    self.pieces.append(head)
            if len(piece.ids):
                self.pieces.append(piece)
            if len(self.pieces) >= self.waiting:
                yield from self._flush(self.waiting // 4)
        yield from self._flush(0)


def pack_documents(
    documents: DataFrame,
    ranks_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_tokens: int = 2048,
    max_segments: int = 128,
    answer_column: str | None = None,
    max_loss: int | None = None,
) -> DataFrame:
    """Per piece: `id` of its document, `start` there, `length`, its `token_ids` (little-endian
    32-bit integers), `doc_tokens` of the whole document, and its `sequence_id` and `offset`.

    A document is its text's ids and an end id, all of them loss-bearing; null texts are empty.
    With an `answer_column`, its ids follow the text's, and only they and the end id bear loss.
    A sequence has at most `max_loss` loss-bearing tokens.
    Repeated rows are packed each on their own. Partitions are packed apart from each other.
    """
    texts = texts_of(documents, id_column, text_column)
    if answer_column:
        answer = F.col(answer_column).cast("string").alias("answer")
        texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), answer)
    id_type = texts.schema["id"].dataType
    arrow_id = to_arrow_type(id_type)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = TokenIds(ranks_file), TaskContext.get().partitionId() << 40

        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for example, *texts in zip(batch.column(0), *(column.to_pylist() for column in batch.columns[1:])):
                    parts = [encoder.of(text) for text in texts]
                    ids = np.concatenate([*parts, [END_OF_DOCUMENT]]).astype("<u4")
                    yield Piece(example.as_py(), 0, ids, len(parts[-1]) + 1 if answer_column else len(ids), len(ids))

        rows: list[tuple] = []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows))
            types = [arrow_id, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
            names = ["id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for sequence, members in enumerate(Packer(max_tokens, max_segments, max_loss).pack(pieces()), sequence):
            offset = 0
            for p in members:
                rows.append((p.example, p.start, len(p.ids), p.ids.tobytes(), p.tokens, sequence, offset))
                offset += len(p.ids)
            if len(rows) >= 4096:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    return texts.mapInArrow(packed, f"id {id_type.simpleString()}, {PLACED}")


def packed_documents(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Where every part of every document stands in sequences of at most 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"), ranks_file or default_ranks_file()).select(
        F.col("id").alias("doc_id"),
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
