import os
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paysift.llm.packing import Packer, Piece, pack_documents, packed_documents
from paysift.llm.tokens import TokenIds, default_ranks_file

ODD_TEXTS = ["", " ", "a  b ", "\n \n x", "it's 'sup", "١٢٣ 漢字　かな 🎉", "x<|endoftext|> y", "été à \t z"]


def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_are_those_of_the_json_vocabulary():
    ids, expected = TokenIds(default_ranks_file()), tokenizer()
    long = " \n" * 60_000
    for text in [*ODD_TEXTS, f"a{long}b", f"{long}<|endoftext|>{long}", f"{long}x" * 2]:
        assert ids.of(text).tolist() == expected.encode(text, add_special_tokens=False).ids
    assert len(ids.of(None)) == 0


def check_packing(rows, texts, most_tokens=2048, most_segments=128):
    """Every document's tokens once, sequences gapless, within limits and without padding."""
    expected, pieces, sequences = tokenizer(), defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row["id"]].append(row)
        sequences[row["sequence_id"]].append(row)
    assert set(pieces) == set(texts)
    for key, parts in pieces.items():
        parts.sort(key=lambda row: row["start"])
        assert [row["start"] for row in parts] == np.cumsum([0, *(row["length"] for row in parts)])[:-1].tolist()
        found = np.frombuffer(b"".join(row["token_ids"] for row in parts), "<u4").tolist()
        assert found == [*expected.encode(texts[key] or "", add_special_tokens=False).ids, 1]
        assert {row["doc_tokens"] for row in parts} == {len(found)}
    for parts in sequences.values():
        parts.sort(key=lambda row: row["offset"])
        ends = np.cumsum([0, *(row["length"] for row in parts)]).tolist()
        assert [row["offset"] for row in parts] == ends[:-1]
        assert ends[-1] <= most_tokens and len(parts) <= most_segments
        assert ends[-1] & (ends[-1] - 1) == 0


def test_documents_round_trip(spark):
    texts = {i: text for i, text in enumerate([*ODD_TEXTS, None, " " * 2_000_000 + "y", "word " * 9000, *["one two"] * 300])}
    rows = spark.createDataFrame(
        [(i, text, "x") for i, text in texts.items()], "doc_id long, text string, sequence_id string"
    )
    check_packing(pack_documents(rows, default_ranks_file()).collect(), texts)
    assert pack_documents(rows.limit(0), default_ranks_file()).count() == 0


def test_query_covers_the_whole_table(spark, sf_dir):
    found = packed_documents(spark, sf_dir)
    total = found.agg(F.sum("length"), F.countDistinct("doc_id"), F.countDistinct("sequence_id")).first()
    assert total[1] == spark.read.parquet(f"{sf_dir}/documents.parquet").count()
    assert total[0] == found.select("doc_id", "doc_tokens").distinct().agg(F.sum("doc_tokens")).first()[0]
    row = found.where("start = 0 and length = doc_tokens").first()
    text = spark.read.parquet(f"{sf_dir}/documents.parquet").where(F.col("doc_id") == row["doc_id"]).first()["text"]
    ids = np.array([*tokenizer().encode(text or "", add_special_tokens=False).ids, 1], "<u4")
    assert zlib.crc32(ids.tobytes()) == row["ids_crc32"]


def test_all_limits_hold_at_once():
    rng = np.random.default_rng(3)
    sizes = [(int(n), int(n * share)) for n, share in zip(rng.integers(1, 900, 400), rng.random(400))]
    pieces = [Piece(i, 0, np.arange(n, dtype=np.uint32), loss, n) for i, (n, loss) in enumerate(sizes)]
    tokens, loss = defaultdict(int), defaultdict(int)
    for members in Packer(tokens=1024, segments=8, loss=600).pack(pieces):
        assert len(members) <= 8
        assert sum(len(p.ids) for p in members) <= 1024
        assert sum(p.loss for p in members) <= 600
        for p in members:
            tokens[p.example] += len(p.ids)
            loss[p.example] += p.loss
    assert [(tokens[i], loss[i]) for i in range(len(sizes))] == sizes


def test_answers_are_limited_in_spark(spark):
    """The prompts and answers are made up for the test."""
    from paysift.llm.packing import pack_documents
    from paysift.llm.tokens import TokenIds, default_ranks_file

    ranks = default_ranks_file()
    rows = [(i, "Say it again. " * (i % 7), "Yes, of course. " * (i % 5 + 1)) for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, answer string")
    encoder, loss, total = TokenIds(ranks), {}, 0
    answers = {i: len(encoder.of(answer)) + 1 for i, _, answer in rows}
    for r in pack_documents(documents, ranks, max_tokens=256, answer_column="answer", max_loss=64).collect():
        first = max(r["start"], r["doc_tokens"] - answers[r["id"]])
        loss[r["sequence_id"]] = loss.get(r["sequence_id"], 0) + max(0, r["start"] + r["length"] - first)
        total += r["length"]
    assert max(loss.values()) <= 64 and sum(loss.values()) == sum(answers.values())
    assert total == sum(len(encoder.of(text)) + answers[i] for i, text, _ in rows)
