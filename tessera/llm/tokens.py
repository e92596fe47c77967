"""Token ids of whole texts under a word-level BPE tokenizer file, with a cache of words.

The tokenizer drops white space and never merges across it, so a text's ids
are those of its space-separated words in order.  Each process keeps the ids of
the words it has met, up to a fixed number, and asks the tokenizer only for new
ones.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

CACHED_WORDS = 900_000
#: ASCII punctuation that the tokenizer splits from letters; an apostrophe may belong to a contraction.
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def tokenizer_text(path: str | None = None) -> str:
    """The JSON text of a tokenizer file: ``path``, or ``word_bpe_49k.json`` in
    the folder that ``TOKENIZER_DIR`` names.  Small enough to send to executors."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Gives token ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, text: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(text)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn_letters(self, words: list[str]) -> None:
        """Words of letters only are single units of the tokenizer, so many fit in one call."""
        ids = self._encode(" ".join(words))
        cuts = np.flatnonzero(self.ends_word[ids]) + 1
        if len(cuts) != len(words) or cuts[-1] != len(ids):
            self.known.update((w, self._encode(w).tobytes()) for w in words)
            return
        data, begin = ids.tobytes(), 0
        for word, end in zip(words, (cuts * 4).tolist()):
            self.known[word] = data[begin:end]
            begin = end

    def _learn(self, words: set[str]) -> None:
        parts, letters, known = [], set(), self.known
        for word in words:
            core = word.rstrip(PUNCTUATION)
            # Capital sigma has a lower case that depends on its place in the word.
            if core.isalpha() and "Σ" not in core:
                small, tail = core.lower(), word[len(core) :]
                parts.append((word, small, tail))
                if small not in known:
                    letters.add(small)
                if tail not in known:
                    known[tail] = self._encode(tail).tobytes()
            else:
                known[word] = self._encode(word).tobytes()
        ordered = sorted(letters)
        for at in range(0, len(ordered), 5000):
            self._learn_letters(ordered[at : at + 5000])
        for word, small, tail in parts:
            known[word] = known[small] + known[tail]

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """The token ids of each text; new words of all texts are learned together."""
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        self._learn(set().union(*split).difference(self.known))
        find = self.known.__getitem__
        return [b"".join(map(find, words)) for words in split]


@lru_cache(maxsize=2)
def encoder(text: str) -> WordEncoder:
    """One encoder per process and tokenizer."""
    return WordEncoder(text)


def forget_words() -> None:
    """Free the words that this process keeps.  Workers are reused, so operators
    that need much memory and no tokens call this first."""
    encoder.cache_clear()
