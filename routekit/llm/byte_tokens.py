"""Byte-level BPE of whole texts: ids through the tokenizers library, and plain token counts through tiktoken."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np

# White space as Unicode defines it; Python's \s also takes four control characters.
BLANK = "\t\n\x0b\x0c\r \x85\xa0  -     　"
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
# Distinct words a task remembers; beyond that it forgets those not in use, so memory stays bounded.
REMEMBERED_WORDS = 300_000


class ByteTokens:
    """Ids of texts, encoding each distinct word once.

    Byte-level BPE never merges from a visible character into white space, nor
    from a letter into a full stop or comma, so a text can be cut there and
    the ids of the parts joined.  White space stays with the word after it.
    Most words repeat, so the library sees only a small part of the text.
    """

    WORDS = re.compile(f" ?[{LATIN}]+(?=[ .,\n]|\\Z)|[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[str, bytes] = {}

    def encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [self.WORDS.findall(t) for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            # Keep what the current texts use: mostly frequent words.
            self.known = {w: self.known[w] for w in set(chain.from_iterable(split)) if w in self.known}
        new = list(set(filterfalse(self.known.__contains__, chain.from_iterable(split))))
        for start in range(0, len(new), 10_000):
            part = new[start:start + 10_000]
            for word, encoding in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = np.array(encoding.ids, dtype="<u4").tobytes()
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def byte_tokens(tokenizer_file: str) -> ByteTokens:
    """The encoder of this Python worker."""
    return ByteTokens(tokenizer_file)


class TokenCounts:
    """Number of tokens of whole texts, for a vocabulary stored as ranks (one base64 token and its rank a line).

    Strings of special tokens count as ordinary text.
    """

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"
    LONG_BLANKS = re.compile(f"[{BLANK}]{{1000,}}")
    # The library's matcher gives up on blank runs of several hundred thousand characters; shorter texts hold none.
    SAFE_LENGTH = 50_000

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})

    def parts(self, text: str) -> Iterator[str]:
        """The text, cut before the last character of each long blank run, where a token always begins."""
        start = 0
        if len(text) > self.SAFE_LENGTH:
            for run in self.LONG_BLANKS.finditer(text):
                if run.end() < len(text):
                    yield text[start:run.end() - 1]
                    start = run.end() - 1
        yield text[start:]

    def count(self, text: str) -> int:
        return sum(len(self.encoding.encode_ordinary(part)) for part in self.parts(text))


@lru_cache(maxsize=1)
def token_counts(rank_file: str) -> TokenCounts:
    """The counter of this Python worker."""
    return TokenCounts(rank_file)
