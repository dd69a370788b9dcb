"""Token ids of a corpus whose texts share passages, and texts from token ids.

Texts are cut where a rolling hash of the last 32 bytes says so, which gives a shared passage the
same chunks wherever it stands. Chunks that make up a fair share of the corpus are encoded once and
sent to all tasks; there can only be so many. A task encodes each other chunk once, as sending it on
costs more than that. The ids of joined chunks are wrong where a join parts a word, so the text
around each join is encoded again, until it meets a place on either side where its ids and the
chunk's must agree.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.shared import shared_folder
from paysift.llm.rows import few_rows, table, texts_of
from paysift.llm.tokens import TokenIds, default_ranks_file

#: Bytes in a chunk: at least, on average beyond that, and at most.
SHORTEST, AVERAGE, LONGEST = 128, 512, 4096
#: Chunks with at least this share of all chunks, and more than one place, are encoded once for all tasks.
COMMON_SHARE = 1 / 20_000
#: Other chunks whose ids a task keeps at hand.
AT_HAND = 1 << 15

SIGNS = np.random.default_rng(32).integers(0, 2**32, 256, np.uint32)

#: Bytes that after a space show that a piece starts with that space: no white space, which may begin
#: with C2 or E1 to E3, and no `<`, which may begin an end mark.
OPENING = np.array([b > 0x20 and b not in (0x3C, 0x7F, 0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)])


def chunk_ends(text: bytes) -> list[int]:
    """Where the text's chunks end. No character is cut."""
    data = np.frombuffer(text, np.uint8)
    hashes, factor = SIGNS[data], 0x9E3779B1
    for width in (1, 2, 4, 8, 16):
        hashes[width:] += hashes[:-width] * np.uint32(factor)
        factor = factor * factor % 2**32
    starts = (data & 0xC0) != 0x80
    marked = np.flatnonzero((hashes[:-1] < 2**32 // AVERAGE) & starts[1:]) + 1
    ends, last = [], 0
    for end in [*marked.tolist(), len(data)]:
        while end - last > LONGEST:
            last += LONGEST
            while not starts[last]:
                last -= 1
            ends.append(last)
        if end - last >= SHORTEST or end == len(data) > last:
            ends.append(end)
            last = end
    return ends


def chunks_of(text: str | None) -> list[bytes]:
    data, start, out = (text or "").encode(), 0, []
    for end in chunk_ends(data) if data else ():
        out.append(data[start:end])
        start = end
    return out


class Joiner:
    """Puts the ids of a text's chunks together."""

    def __init__(self, encoder: TokenIds):
        self.encoder = encoder
        self.lengths = np.array([len(token) for token in encoder.tokens])

    def ids(self, chunks: list[bytes], parts: list[np.ndarray]) -> np.ndarray:
        """The ids that the whole text has, from those that its chunks have on their own."""
        ids = np.concatenate(parts) if parts else np.empty(0, np.uint32)
        if len(parts) < 2:
            return ids
        text = b"".join(chunks)
        data = np.frombuffer(text, np.uint8)
        sure = np.flatnonzero((data[:-1] == 0x20) & OPENING[data[1:]])
        stretches: list[list[int]] = []
        for join in np.cumsum([len(chunk) for chunk in chunks[:-1]]).tolist():
            before, after = np.searchsorted(sure, [join - 1, join])
            start = int(sure[before - 1]) if before else 0
            end = int(sure[after]) if after < len(sure) else len(data)
            if stretches and start < stretches[-1][1]:
                stretches[-1][1] = end
            else:
                stretches.append([start, end])
        starts = np.cumsum(self.lengths[ids]) - self.lengths[ids]
        out, last = [], 0
        for start, end in stretches:
            first, next_kept = np.searchsorted(starts, [start, end])
            out += [ids[last:first], self.encoder.of(text[start:end].decode())]
            last = next_kept
        return np.concatenate([*out, ids[last:]])


def digest(chunk: bytes) -> bytes:
    return blake2b(chunk, digest_size=16).digest()


def common_chunks(texts: DataFrame, ranks_file: str) -> dict[bytes, np.ndarray]:
    """Ids of the chunks that are common in `texts`, by digest. There are at most 1 / COMMON_SHARE."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(digest(chunk) for text in batch.column(1).to_pylist() for chunk in chunks_of(text))
            yield pa.RecordBatch.from_pydict(
                {"digest": pa.array(counts, pa.binary()), "places": pa.array(counts.values(), pa.int64())}
            )

    counts = texts.mapInArrow(counted, "digest binary, places long").groupBy("digest").agg(F.sum("places").alias("places"))
    counts = counts.checkpoint()
    least = max(2, COMMON_SHARE * (counts.agg(F.sum("places")).first()[0] or 0))
    common = {bytes(row["digest"]) for row in counts.where(F.col("places") >= least).collect()}

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        missing = set(common)
        for batch in batches:
            chunks = {chunk for text in batch.column(1).to_pylist() for chunk in chunks_of(text) if digest(chunk) in missing}
            missing -= set(map(digest, chunks))
            yield pa.RecordBatch.from_pydict({"chunk": pa.array(chunks, pa.binary())})

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenIds(ranks_file)
        for batch in batches:
            ids = [encoder.of(chunk.decode()).tobytes() for chunk in batch.column(0).to_pylist()]
            yield batch.append_column("ids", pa.array(ids, pa.binary()))

    rows = texts.mapInArrow(found, "chunk binary").distinct().mapInArrow(encoded, "chunk binary, ids binary")
    return {digest(bytes(row["chunk"])): np.frombuffer(bytes(row["ids"]), np.uint32) for row in rows.collect()} if common else {}


def encode_texts(
    documents: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: `id` and the text's `ids` as little-endian unsigned 32-bit integers.

    Null and empty texts have none. Repeated rows each get a result; other columns are ignored.
    """
    shared_folder(documents.sparkSession)
    texts = texts_of(documents, id_column, text_column)
    common = common_chunks(texts, ranks_file)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenIds(ranks_file)
        joiner = Joiner(encoder)

        @lru_cache(AT_HAND)
        def chunk_ids(chunk: bytes) -> np.ndarray:
            known = common.get(digest(chunk))
            return encoder.of(chunk.decode()) if known is None else known

        for batch in few_rows(batches):
            out = []
            for text in batch.column(1).to_pylist():
                chunks = chunks_of(text)
                out.append(joiner.ids(chunks, [chunk_ids(chunk) for chunk in chunks]).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["id", "ids"])

    return texts.mapInArrow(encoded, f"id {texts.schema['id'].dataType.simpleString()}, ids binary")


def text_bytes(encoder: TokenIds, ids: np.ndarray) -> bytes:
    return b"".join(map(encoder.tokens.__getitem__, ids.tolist()))


def decode_texts(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """The rows with the `text` that their `ids` stand for; null for null ids.

    Ids outside the vocabulary stand for nothing, and bytes that are no UTF-8 for U+FFFD.
    """
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenIds(ranks_file)
        for batch in few_rows(batches):
            texts = []
            for data in batch.column("ids").to_pylist():
                ids = np.frombuffer(data or b"", "<u4")
                text = text_bytes(encoder, ids[ids < len(encoder.tokens)]).decode("utf-8", "replace")
                texts.append(None if data is None else text)
            yield batch.append_column("text", pa.array(texts, pa.string()))

    kept = encoded.drop("text")
    types = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept.schema)
    return kept.mapInArrow(decoded, f"{types}, text string")


def document_tokens(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    ranks_file = ranks_file or default_ranks_file()
    return decode_texts(encode_texts(table(spark, folder, "documents"), ranks_file), ranks_file).select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
