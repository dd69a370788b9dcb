import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from paysift.llm import shared_chunks
from paysift.llm.shared_chunks import Joiner, chunk_ends, decode_texts, document_tokens, encode_texts
from paysift.llm.tokens import TokenIds, default_ranks_file

SIGNS = ["a", "the", "'s", "'re", "'", " ", "  ", "\n", "\t", "12", "é", "漢字", "　", " ", "\xa0", "🎉", "<|endoftext|>", "<|", ".", "ж", " x"]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_joined_chunks_have_the_ids_of_the_whole_text(tokenizer):
    """Texts are made up of signs that pieces depend on, and cut anywhere."""
    rng, encoder = np.random.default_rng(5), TokenIds(default_ranks_file())
    joiner = Joiner(encoder)
    for _ in range(3000):
        text = "".join(rng.choice(SIGNS, rng.integers(2, 40)))
        cuts = sorted({0, len(text), *rng.integers(0, len(text), rng.integers(0, 6)).tolist()})
        chunks = [text[a:b] for a, b in zip(cuts, cuts[1:])]
        assert joiner.ids([chunk.encode() for chunk in chunks], [encoder.of(chunk) for chunk in chunks]).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, (text, cuts)


def test_chunks_follow_the_content():
    rng = np.random.default_rng(6)
    passage = " ".join(map(str, rng.integers(0, 999, 3000))).encode()
    chunks = []
    for text in (passage, b"Something else " * 7 + passage, "漢".encode() * 5000, b" " * 9000, b"x"):
        ends = chunk_ends(text)
        assert ends == sorted(set(ends)) and ends[-1] == len(text)
        parts = [text[a:b] for a, b in zip([0, *ends], ends)]
        assert max(map(len, parts)) <= shared_chunks.LONGEST and all(part.decode() for part in parts)
        chunks.append(parts)
    assert len(set(chunks[0]) & set(chunks[1])) >= len(chunks[0]) - 2


def test_common_chunks_are_those_that_repeat(spark, monkeypatch):
    passage = " ".join(map(str, range(2000)))
    rows = spark.createDataFrame([(1, passage), (2, f"Before. {passage}"), (3, "Alone"), (4, None)], "id long, text string")
    first, second = (set(shared_chunks.chunks_of(text)) for text in (passage, f"Before. {passage}"))
    found = shared_chunks.common_chunks(rows, default_ranks_file())
    assert found.keys() == set(map(shared_chunks.digest, first & second)) != set()
    monkeypatch.setattr(shared_chunks, "COMMON_SHARE", 0.5)
    assert shared_chunks.common_chunks(rows, default_ranks_file()) == {}


def test_rows_round_trip(spark, tokenizer):
    shared = " ".join(f"passage{i}" for i in range(500))
    texts = [None, "", " ", "a <|endoftext|> b", "word " * 20_000, "x" * 30_000, " " * 1_200_000 + "y", *[f"{i} {shared} {i}" for i in range(40)], "é" * 5000]
    rows = [(i % 20, text, b"x") for i, text in enumerate(texts)] * 2
    documents = spark.createDataFrame(rows, "doc_id int, text string, ids binary")
    encoded = encode_texts(documents, default_ranks_file())
    found = Counter((r["id"], r["ids"], r["text"]) for r in decode_texts(encoded, default_ranks_file()).collect())
    ids = {text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes() for text in texts}
    assert found == Counter((i, ids[text], text or "") for i, text, _ in rows)
    assert encode_texts(documents.limit(0), default_ranks_file()).count() == 0


def test_unknown_ids_and_broken_characters(spark):
    ids = np.array([64, 2**31, 108], "<u4").tobytes()
    rows = spark.createDataFrame([(1, ids, "old"), (2, None, "old")], "id long, ids binary, text string")
    tokens = TokenIds(default_ranks_file()).tokens
    expected = (tokens[64] + tokens[108]).decode("utf-8", "replace")
    assert [(r["id"], r["text"]) for r in decode_texts(rows, default_ranks_file()).collect()] == [(1, expected), (2, None)]


def test_query_matches_the_tokenizer(spark, sf_dir, odd_dir, tokenizer):
    for folder in (sf_dir, odd_dir):
        found, expected = Counter(tuple(r) for r in document_tokens(spark, folder).collect()), Counter()
        for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
            ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
            digests = np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False).encode()
            expected[(row["doc_id"], len(ids), *(hashlib.sha256(data).hexdigest() for data in digests))] += 1
        assert found == expected
