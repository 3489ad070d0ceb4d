"""Token ids of whole texts with a lower-casing word tokenizer, at the cost of its new words only."""

from __future__ import annotations

import functools
import os
import re

import numpy as np
from tokenizers import Tokenizer

#: Words whose ids a worker remembers.  Beyond it, the worker starts anew.
REMEMBERED_WORDS = 300_000
#: Latin letters in lower case: a word of these alone is one piece for the tokenizer.
LETTERS = re.compile(r"[a-zß-öø-ÿ]+")
#: Such a word with ASCII punctuation behind it: two pieces.
PUNCTUATED = re.compile(r"([a-zß-öø-ÿ]+)([!-/:-@\[-`{-~]+)")


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the word vocabulary in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokens(dict):
    """Little-endian 32-bit token ids of words, by the word's bytes.

    The tokenizer drops white space and never joins pieces across it, so the ids
    of a text are those of its words.  It also ignores case, so A-Z can be
    lowered first.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        letters = [c for c in map(chr, range(0x61, 0x100)) if LETTERS.fullmatch(c)]
        self.symbols = {ord(c): split(c)[0][0] for c in letters}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if LETTERS.fullmatch(text):
            ids = [t.id for t in self.tokenizer.model.tokenize(text.translate(self.symbols))]
        elif parts := PUNCTUATED.fullmatch(text):
            self[word] = both = self[parts[1].encode()] + self[parts[2].encode()]
            return both
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text, 4 bytes each; none for null."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        raw = (text or "").encode()
        # Special tokens are written in lower case and count only as such.
        words = raw.split() if b"<|" in raw else raw.lower().split()
        return b"".join(map(self.__getitem__, words))


@functools.lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """The worker's own tokenizer for a vocabulary file."""
    return WordTokens(path)
