"""Encode texts with the ``tokenizers`` library, each new word once.

A tokenizer that lower-cases, drops white space and takes runs of letters
apart from other characters gives a text the ids of its words in a row. Words
repeat, so each distinct word is encoded once by the library and its packed
ids are reused. Other tokenizers encode whole texts.
"""

from __future__ import annotations

import gc
import json
import os
from collections.abc import Iterable, Iterator
from typing import TYPE_CHECKING
from unicodedata import is_normalized

import numpy as np

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# Words kept per process in each of two generations: the older one goes when the newer is full.
WORDS_KEPT = 400_000
GROUP_CHARS = 1_000_000
# The library takes some hundred bytes a token while it encodes.
LEARNED_AT_ONCE = 20_000
GROUP_TEXTS = 1000
# The way of splitting for which words can be encoded one by one.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOADED: dict[str, TextEncoder] = {}


def read_spec(path: str) -> str:
    """The tokenizer file's JSON text, read where the job starts and sent along with its tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _keeps_letters(word: str) -> bool:
    """Whether the library's normalizing leaves a lower-case word as it is; some letters come apart into marks."""
    return word.isascii() or ("\u0130" not in word and is_normalized("NFC", word))


class TextEncoder:
    """Turns texts into their ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        parts = json.loads(spec)
        self._tokenizer = self._load(parts)
        self._words: dict[str, bytes] = {"": b""}
        self._older: dict[str, bytes] = {}
        self.by_word = self._splits_words(parts)
        vocab = self._tokenizer.get_vocab()
        self.largest_id = max(vocab.values())
        if self.by_word:
            self._ends = np.zeros(self.largest_id + 1, dtype=bool)
            self._ends[[i for token, i in vocab.items() if token.endswith("</w>")]] = True
            self._mark = self._ids("\0")[0]
            # Lower-case words of letters need no normalizing and no splitting but at spaces.
            steps = [{"type": "WhitespaceSplit"}, parts["pre_tokenizer"]["pretokenizers"][1]]
            plain = {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": steps}}
            self._letters = self._load(parts | plain)

    @staticmethod
    def _load(parts: dict) -> Tokenizer:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(json.dumps(parts))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @staticmethod
    def _splits_words(spec: dict) -> bool:
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        split = {"type": "Split", "pattern": {"Regex": WORD_PATTERN}, "behavior": "Removed", "invert": True}
        lowers = any(n["type"] == "Lowercase" for n in (spec.get("normalizer") or {}).get("normalizers", []))
        plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["content"].isalpha()
                        or t["content"].split() != [t["content"]] for t in spec.get("added_tokens", []))
        return (steps[0] == split and [s["type"] for s in steps[1:]] == ["ByteLevel"] and lowers and plain
                and spec["model"].get("end_of_word_suffix") == "</w>")

    def _ids(self, text: str, tokenizer: Tokenizer | None = None) -> np.ndarray:
        found = (tokenizer or self._tokenizer).encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(found.ids, dtype="<u4")

    def _cut(self, words: list[str], ids: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> None:
        packed = ids.tobytes()
        self._words.update(
            (w, packed[a:b]) for w, a, b in zip(words, (4 * starts).tolist(), (4 * stops).tolist()))

    def _learn_letters(self, words: list[str]) -> None:
        """Lower-case words of letters only: each ends with its only word-end token."""
        ids = self._ids(" ".join(words), self._letters)
        stops = np.flatnonzero(self._ends[ids]) + 1
        if len(stops) == len(words):
            self._cut(words, ids, np.append(0, stops[:-1]), stops)
        else:
            self._learn_any(words)

    def _learn_any(self, words: list[str]) -> None:
        """Any words: a lone NUL between them has an id that no word without NUL can hold."""
        joined = [w for w in words if "\0" not in w]
        ids = self._ids(" \0 ".join(joined))
        marks = np.flatnonzero(ids == self._mark)
        self._cut(joined, ids, np.append(0, marks + 1), np.append(marks, len(ids)))
        self._words.update((w, self._ids(w).tobytes()) for w in words if "\0" in w)

    def _learn(self, new: set[str]) -> None:
        """Add words to the known ones; a closing comma or full stop is a token of its own."""
        known, ended, other = self._words, [], []
        letters = set()
        for word in new:
            if word.isalpha():
                letters.add(word)
            elif word[-1] in ",." and word[:-1].isalpha() and _keeps_letters(word):
                letters.add(word[:-1])
                ended.append(word)
            else:
                other.append(word)
        letters = letters.difference(known)
        odd = {w for w in letters if not (w.islower() and _keeps_letters(w))}
        plain = list(letters - odd)
        for start in range(0, len(plain), LEARNED_AT_ONCE):
            self._learn_letters(plain[start:start + LEARNED_AT_ONCE])
        if odd or other or "," not in known:
            self._learn_any([",", ".", *odd, *other])
        known.update([(word, known[word[:-1]] + known[word[-1]]) for word in ended])

    def _add(self, words: set[str]) -> None:
        """Make all of ``words`` known."""
        new = words.difference(self._words)
        if len(self._words) + len(new) > WORDS_KEPT:
            self._older, self._words = self._words, {"": b""}
            new = words.difference(self._words)
        unseen = new.difference(self._older)
        self._words.update([(w, self._older[w]) for w in new - unseen])
        if unseen:
            self._learn(unseen)

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return [self._ids(text).tobytes() if text else b"" for text in texts]
        # Python lower-cases these two capitals unlike the library, which then sees them as they are.
        split = [(text if "\u03a3" in text or "\u0130" in text else text.lower()).replace("\n", " ").split(" ")
                 for text in texts]
        self._add(set().union(*split))
        ids_of = self._words.__getitem__
        return [b"".join(map(ids_of, words)) for words in split]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of each text in order; NULL counts as empty. Texts are taken in groups to save library calls."""
        group, chars = [], 0
        for text in texts:
            group.append(text or "")
            chars += len(group[-1])
            if chars >= GROUP_CHARS or len(group) >= GROUP_TEXTS:
                yield from self._encode_group(group)
                group, chars = [], 0
        yield from self._encode_group(group)


def encoder(spec: str) -> TextEncoder:
    """The process's encoder for a tokenizer, built once."""
    if spec not in _LOADED:
        # Hundreds of thousands of small lasting objects make Python's default garbage collection a large cost.
        gc.set_threshold(200_000, 100, 100)
        _LOADED.clear()
        _LOADED[spec] = TextEncoder(spec)
    return _LOADED[spec]
