"""Reading the words of texts of any length."""

from __future__ import annotations

import re
from collections.abc import Iterator

SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_blocks(text: bytes, block_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text, divided by ASCII white space, in lists from about ``block_bytes`` each.

    Lists follow each other and no word is cut, so a text of any length needs the memory of one block.
    """
    start = 0
    while start < len(text):
        border = SPACE.search(text, start + block_bytes)
        end = border.start() if border else len(text)
        yield text[start:end].split()
        start = end
