"""Token ids of many texts at once.

A tokenizer whose tokens never span a blank gives each word the same ids
wherever it stands, so every distinct word is encoded once and its ids are
copied to all its places.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from marketlens.llm.words import Words, ranges

_KNOWN_WORDS = 1 << 21
_TOGETHER = 100
# Letters, then perhaps marks: such a word is split into these two parts and nothing else.
_PLAIN = re.compile("[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+([.,;:!?]*)")


def read_tokenizer(path: str) -> str:
    """The definition of a tokenizer that drops blanks, as text to send to tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class TokenIds:
    """Encodes texts and remembers about two million distinct words."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.words, self.starts, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def ids_of(self, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = [np.array(x, dtype=np.uint32) for x in found]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), [len(x) for x in found]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each word has.

        Plain words are encoded many at a time, which takes half as long, and told apart by the tokens that end a part.
        """
        plain = [_PLAIN.fullmatch(x) for x in words] if self.last.any() else [None] * len(words)
        parts = np.array([1 + bool(m[1]) if m else 0 for m in plain], dtype=np.int64)
        order = np.argsort(parts == 0, kind="stable")
        n = int((parts > 0).sum())
        together = [words[i] for i in order[:n]]
        ids, _ = self.ids_of([" ".join(together[i : i + _TOGETHER]) for i in range(0, n, _TOGETHER)])
        ends = np.flatnonzero(self.last[ids])[np.cumsum(parts[order[:n]]) - 1] + 1
        others, counts = self.ids_of([words[i] for i in order[n:]])
        lengths, starts = np.empty(len(words), dtype=np.int64), np.empty(len(words), dtype=np.int64)
        lengths[order] = np.concatenate([np.diff(ends, prepend=0), counts])
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        return np.concatenate([ids, others])[ranges(starts, lengths)], lengths

    def learn(self, words: Words, hashes: np.ndarray, at: np.ndarray) -> None:
        """Add distinct new words, given by hash in ascending order and a place of each."""
        raw = words.flat.tobytes()
        ids, lengths = self.encode_words(
            [raw[a:b].decode("utf-8") for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
        )
        places = np.searchsorted(self.words, hashes)
        self.words = np.insert(self.words, places, hashes)
        self.starts = np.insert(self.starts, places, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, places, lengths)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has; a null text has none."""
        words = Words(texts)
        distinct, at, places = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.words) > _KNOWN_WORDS:
            self.forget()
        near = np.minimum(np.searchsorted(self.words, distinct), max(0, len(self.words) - 1))
        new = self.words[near] != distinct if len(self.words) else np.ones(len(distinct), dtype=bool)
        if new.any():
            self.learn(words, distinct[new], at[new])
        entry = np.searchsorted(self.words, distinct)[places]
        lengths = self.lengths[entry]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[ranges(self.starts[entry], lengths)], np.diff(ends[words.firsts])


@lru_cache(maxsize=1)
def encoder(definition: str) -> TokenIds:
    """The encoder of this Python worker, with the words that earlier tasks have learnt."""
    return TokenIds(definition)
