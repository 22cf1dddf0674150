"""Encoding text with a published byte-level BPE vocabulary.

The vocabulary comes as a file of ranks: one base64 token and its id per line.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable

import numpy as np

#: How byte-level BPE splits text into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Marks the end of a text.  Its id follows those of the ranks.
END_OF_TEXT = "<|endoftext|>"
#: White space as the split pattern has it, in runs that are too long for its search.
_LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content, read once on the driver and shipped to the tasks.

    ``path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def encoder(ranks: bytes) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, built once per Python worker.

    The name of the end-of-text token inside a text is that token, as usual for
    this vocabulary.  Drop it from the texts first if they are not trusted.
    """
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
    end_of_text = [max(merges.values()) + 1]

    def parts(text: str):
        at = 0
        for blanks in _LONG_BLANKS.finditer(text):
            # The last blank before a word belongs to the word, all others are one piece.
            stop = blanks.end() - (blanks.end() < len(text))
            yield encoding.encode_to_numpy(text[at : blanks.start()], disallowed_special=())
            yield encoding._encode_single_piece(text[blanks.start() : stop])
            at = stop
        yield encoding.encode_to_numpy(text[at:], disallowed_special=())

    def encode(text: str) -> np.ndarray:
        first, *others = text.split(END_OF_TEXT)
        found = [*parts(first)]
        for other in others:
            found += [end_of_text, *parts(other)]
        return np.concatenate(found).astype("<u4")

    return encode
