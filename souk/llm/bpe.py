"""Byte-level byte-pair encoding and decoding.

The encoder walks a word once. At each position it takes the longest token
that an Aho-Corasick automaton found there and checks it against the token
before: two neighbours are compatible when merging in rank order would have
left the border between them. If they are not, it tries the next shorter
token, and if none is left it takes back the previous one. Positions found
dead are remembered, so the walk stays linear and its result equals merging
pair by pair. The decoder copies token bytes out of one table by offsets.

Added tokens in a text become their own ids. NULL and empty texts have no ids
and decode to an empty text. Ids that don't form valid UTF-8 decode with
replacement characters.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from souk.llm.tokens import read_spec

# How a text splits into words before merging; white space is Unicode's White_Space property.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
WORDS_KEPT = 400_000
_LOADED: dict[str, BytePairCodec] = {}


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAC + 1), *range(0xAE, 0xFF + 1)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class BytePairCodec:
    """Encoder and decoder built from the JSON text of a byte-level ``tokenizers`` file."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        letters, vocab = _byte_letters(), parsed["model"]["vocab"]
        added = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        # Ids are those of the file; rank 0 is a single byte, later merges rank higher.
        self._merged = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges, 1)}
        self._halves = {vocab[a + b]: (vocab[a], vocab[b], rank) for rank, (a, b) in reversed([*enumerate(merges, 1)])}
        size = max([*vocab.values(), *added.values()]) + 1
        table = [b""] * size
        for token, i in vocab.items():
            table[i] = bytes(letters[c] for c in token)
        for token, i in added.items():
            table[i] = token.encode()
        self._blob = np.frombuffer(b"".join(table), np.uint8)
        self._sizes = np.array([len(t) for t in table], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        usable = {table[i].decode("latin-1"): i for i in vocab.values() if i in self._halves or len(table[i]) == 1}
        self._length = {i: len(token) for token, i in usable.items()}
        self._shorter = {
            i: next((usable[token[:k]] for k in range(len(token) - 1, 0, -1) if token[:k] in usable), None)
            for token, i in usable.items()}
        self._automaton = ahocorasick.Automaton()
        for token, i in usable.items():
            self._automaton.add_word(token, (i, len(token) - 1))
        self._automaton.make_automaton()
        self._added = added
        self._added_pattern = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) \
            if added else None
        self._compatible: dict[tuple[int, int], bool] = {}
        self._words: dict[str, np.ndarray] = {}

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two neighbouring tokens.

        Undoes the later of their last merges step by step. The parts that face
        each other must never form a merge that ranks before the one undone; on
        equal ranks the pair further left merges first.
        """
        pair = (left, right)
        if pair in self._compatible:
            return self._compatible[pair]
        limit, fits = len(self._merged) + 2, None
        while fits is None:
            left_rank = self._halves[left][2] if left in self._halves else 0
            right_rank = self._halves[right][2] if right in self._halves else 0
            if self._merged.get((left, right), limit) < limit:
                fits = False
            elif not left_rank and not right_rank:
                fits = True
            elif left_rank > right_rank:
                left, limit = self._halves[left][1], left_rank
            else:
                right, limit = self._halves[right][0], right_rank + 1
        self._compatible[pair] = fits
        return fits

    def _encode_word(self, word: str) -> list[int]:
        text = word.encode().decode("latin-1")
        longest: list[int | None] = [None] * (len(text) + 1)
        for end, (token, back) in self._automaton.iter(text):
            longest[end - back] = token
        ids, at, dead = [], 0, set()
        token = longest[0]
        while at < len(text):
            stop = at + self._length[token]
            if stop not in dead and (not ids or self._fits(ids[-1], token)):
                ids.append(token)
                at, token = stop, longest[stop]
                continue
            token = self._shorter[token]
            while token is None:
                dead.add(at)
                token = ids.pop()
                at -= self._length[token]
                token = self._shorter[token]
        return ids

    def _encode_plain(self, text: str) -> list[np.ndarray]:
        words = WORDS.findall(text)
        known = self._words
        found = list(map(known.get, words))
        if any(ids is None for ids in found):
            if len(known) > WORDS_KEPT:
                known.clear()
            for i, ids in enumerate(found):
                if ids is None:
                    word = words[i]
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = np.array(self._encode_word(word), "<i4").tobytes()
                    found[i] = ids
        return found

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, "<i4")
        parts, at = [], 0
        for match in self._added_pattern.finditer(text) if self._added_pattern else ():
            parts += self._encode_plain(text[at:match.start()])
            parts.append(np.array([self._added[match[0]]], "<i4").tobytes())
            at = match.end()
        parts += self._encode_plain(text[at:] if at else text)
        return np.frombuffer(b"".join(parts), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        sizes = self._sizes[ids]
        ends = np.cumsum(sizes)
        where = np.repeat(self._starts[ids] - (ends - sizes), sizes)
        where += np.arange(len(where))
        return self._blob[where].tobytes().decode("utf-8", errors="replace")


def codec(spec: str) -> BytePairCodec:
    """The process's codec for a tokenizer, built once."""
    if spec not in _LOADED:
        _LOADED.clear()
        _LOADED[spec] = BytePairCodec(spec)
    return _LOADED[spec]


def encode(text: Column | str, tokenizer: str) -> Column:
    """Token ids of a text column, as an array of ints; ``tokenizer`` is a file's path, read here only."""
    spec = read_spec(tokenizer)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(spec)
        for texts in batches:
            ids = [own.encode(t.as_py()) for t in texts]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, "<i4"), *ids]))

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column | str, tokenizer: str) -> Column:
    """Text of a column of token ids; a NULL array gives an empty text."""
    spec = read_spec(tokenizer)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(spec)
        for arrays in batches:
            flat = arrays.values.to_numpy()
            bounds = arrays.offsets.to_numpy()
            yield pa.array((own.decode(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:])), pa.string())

    return F.arrow_udf(run, "string")(ids)
