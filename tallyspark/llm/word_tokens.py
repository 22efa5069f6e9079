"""Token ids of texts by the tokenizers library, encoding each distinct word once.

For vocabularies in which white space only separates words, the ids of a text
are those of its words in turn. A worker therefore encodes a word when it first
meets it, joined with other new words, and remembers its ids.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core

from tokenizers import Tokenizer

#: Distinct words that a worker remembers; beyond it, it forgets all and goes on.
REMEMBERED_WORDS = 1_000_000
#: A word of its own for the tokenizer, put between words that are encoded together.
_MARK = b"0"
_JOINED = 300
_TAIL = b",.!?;:"

#: One encoder per vocabulary and worker process.
_encoders: dict[str, WordTokens] = {}


class WordTokens:
    def __init__(self, vocabulary: bytes) -> None:
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.known: dict[bytes, bytes] = {}
        self.little = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        if [t.id for t in self.tokenizer.model.tokenize("words")] != self._ids("words"):
            raise ValueError("this vocabulary changes plain words before merging")
        mark = self._ids("0")
        if len(mark) != 1 or self._ids("be 0\tof\n") != [*self._ids("be"), *mark, *self._ids("of")]:
            raise ValueError("white space is more than a separator in this vocabulary")
        self.mark = mark[0]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words.

        Plain lower-case words are cut into letters and closing marks, which
        the vocabulary splits anyway, so that most letters are known already.
        """
        known, little, tokenize = self.known, self.little, self.tokenizer.model.tokenize
        others = []
        for word in words:
            letters = word.rstrip(_TAIL)
            if not (letters.isalpha() and letters.islower()):  # of bytes: ASCII letters only
                others.append(word)
                continue
            ids = known.get(letters)
            if ids is None:  # one word of letters is what the merges start from
                known[letters] = ids = b"".join([little[token.id] for token in tokenize(letters.decode())])
            if len(letters) < len(word):
                marks = word[len(letters) :]
                if marks not in known:
                    self._encode_others([marks])
                known[word] = ids + known[marks]
        self._encode_others(others)

    def _encode_others(self, words: list[bytes]) -> None:
        """Encode words with other characters, many at a time."""
        alone = [w for w in words if _MARK in w or b"<" in w]
        joined = [w for w in words if not (_MARK in w or b"<" in w)]
        groups = [joined[k : k + _JOINED] for k in range(0, len(joined), _JOINED)]
        for group, encoding in zip(groups, self.tokenizer.encode_batch_fast([b" 0 ".join(g).decode() for g in groups], add_special_tokens=False)):
            ids = np.array(encoding.ids, "<u4")
            marks = 4 * np.flatnonzero(ids == self.mark)
            data = ids.tobytes()
            self.known.update((w, data[a:b]) for w, a, b in zip(group, [0, *(marks + 4).tolist()], [*marks.tolist(), len(data)], strict=True))
        for word, encoding in zip(alone, self.tokenizer.encode_batch_fast([w.decode() for w in alone], add_special_tokens=False)):
            self.known[word] = np.array(encoding.ids, "<u4").tobytes()

    def encode(self, texts: list[bytes], end: bytes = b"") -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers, each followed by ``end``."""
        # the vocabulary folds case; only special strings are told apart by it
        split = [(text if b"<" in text else text.lower()).split() for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self._learn(set().union(*split).difference(self.known))
        get = self.known.__getitem__
        return [b"".join(map(get, words)) + end for words in split]


def encoder(vocabulary: bytes) -> WordTokens:
    """The encoder of this worker for a vocabulary file's bytes."""
    key = hashlib.sha256(vocabulary).hexdigest()
    if key not in _encoders:
        _encoders[key] = WordTokens(vocabulary)
    return _encoders[key]
