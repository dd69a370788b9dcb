"""Token ids of whole texts from a byte-pair vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np

#: How texts are split before merging: contractions, words, numbers, other signs, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space as `\s` means it above. The splitting pattern fails on runs of a million characters.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")

#: Marks the end of a document when it stands in a text.
END_OF_TEXT = "<|endoftext|>"


def default_ranks_file() -> str:
    """The 50k byte-pair vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class TokenIds:
    """Encodes texts with the ranks of a vocabulary file (one `base64 rank` pair a line).

    Gives the ids that the vocabulary's JSON form gives in the `tokenizers` library, at about
    four times its speed. The end-of-text mark is the id after the last rank.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        #: The bytes of each token, by id.
        self.tokens = [token for token, _ in sorted(ranks.items(), key=lambda pair: pair[1])] + [END_OF_TEXT.encode()]
        self.encoding = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.unsplit = tiktoken.Encoding("unsplit", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def _ids(self, text: str) -> Iterator[list[int]]:
        """Ids of a text without end marks. Long white space is a piece, less its last sign if a word follows."""
        start = 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 100_000 else ():
            end = run.end() - (run.end() < len(text))
            yield self.encoding.encode_ordinary(text[start : run.start()])
            yield self.unsplit.encode_ordinary(text[run.start() : end])
            start = end
        yield self.encoding.encode_ordinary(text[start:])

    def of(self, text: str | None) -> np.ndarray:
        """The text's ids; none for null."""
        if not text:
            return np.empty(0, np.uint32)
        if END_OF_TEXT not in text and len(text) < 100_000:
            return np.array(self.encoding.encode_ordinary(text), np.uint32)
        out: list[int] = []
        for place, part in enumerate(text.split(END_OF_TEXT)):
            out += [len(self.tokens) - 1] * (place > 0)
            for ids in self._ids(part):
                out += ids
        return np.array(out, np.uint32)
