"""Byte-level BPE encoding and decoding of text columns.

Merging a word's bytes pair by pair is exact but slow.  Most words need none
of it: a greedy longest match proposes their tokens, and a proposal is right
exactly if no two neighbouring tokens would have merged across their border
while they formed.  All neighbours of all new words of a batch are tested
together with numpy, and only words that fail are merged exactly.  Encoded
words are kept for later texts up to a fixed number.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.hashing import PART_BYTES, blocks

#: Words whose tokens a task keeps.
KEPT_WORDS = 400_000

#: How byte-level vocabularies split text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_NEVER = np.iinfo(np.int64).max


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Tokens and merges of a tokenizer file; ids are those of the file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model, splitter = parsed["model"], parsed["pre_tokenizer"] or {}
        if parsed["normalizer"] or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space"):
            raise ValueError("only byte-level tokenizers without a normalizer or prefix space are supported")
        if model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges"):
            raise ValueError("only plain BPE models are supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in parsed["added_tokens"]):
            raise ValueError("added tokens that take up surrounding text are not supported")
        letters, ids = _printable_bytes(), model["vocab"]
        self.added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.bytes = [b""] * (1 + max([*ids.values(), *self.added.values()]))
        for token, k in ids.items():
            self.bytes[k] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, k in self.added.items():
            self.bytes[k] = token.encode()
        self.of_byte = [ids[c] for c, _ in sorted(letters.items(), key=lambda pair: pair[1])]

        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        size = len(self.bytes)
        self.left, self.right, self.rank = (np.full(size, -1, np.int64) for _ in range(3))
        simple = np.zeros(size, bool)
        simple[self.of_byte] = True
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            x, y, token = ids[a], ids[b], ids[a + b]
            self.merges[x, y] = rank, token
            # A token that several merges make, or one made before its parts, is left to exact merging.
            simple[token] = self.rank[token] < 0 and simple[x] and simple[y] and rank > max(self.rank[x], self.rank[y])
            self.left[token], self.right[token], self.rank[token] = x, y, rank
        codes = np.array([x * size + y for x, y in self.merges], np.int64)
        order = np.argsort(codes)
        self._codes = np.append(codes[order], _NEVER)
        self._ranks = np.append(np.array([r for r, _ in self.merges.values()], np.int64)[order], _NEVER)

        made = np.flatnonzero(simple & (self.rank >= 0))
        simple[made] = self.stay_apart(self.left[made], self.right[made], self.rank[made])
        for token in made[np.argsort(self.rank[made])]:
            simple[token] &= simple[self.left[token]] and simple[self.right[token]]
        self.whole = {self.bytes[k]: int(k) for k in np.flatnonzero(simple)}
        self.longest: dict[bytes, int] = {}
        for token in self.whole:
            self.longest[token[:2]] = max(self.longest.get(token[:2], 1), len(token))

    def stay_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = _NEVER) -> np.ndarray:
        """Whether tokens a and b, side by side, form without any merge across their border before the rank ``until``.

        Going back in time, the piece at the border that formed last is split
        again, on either side, and every pair of pieces that stood side by
        side is looked up.  Of equal merges the left one comes first.
        """
        apart = np.ones(len(a), bool)
        at = np.arange(len(a))
        a_until = b_until = np.broadcast_to(np.int64(until), len(a))
        while len(at):
            code = a * len(self.bytes) + b
            found = np.searchsorted(self._codes, code)
            rank = np.where(self._codes[found] == code, self._ranks[found], _NEVER)
            merged = (rank < a_until) & (rank <= b_until) & (rank < _NEVER)
            apart[at[merged]] = False
            go_on = ~merged & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            at, a, b, a_until, b_until = at[go_on], a[go_on], b[go_on], a_until[go_on], b_until[go_on]
            split_a = self.rank[a] > self.rank[b]
            a_until, b_until = np.where(split_a, self.rank[a], a_until), np.where(split_a, b_until, self.rank[b])
            a, b = np.where(split_a, self.right[a], a), np.where(split_a, b, self.left[b])
        return apart

    def longest_match(self, word: bytes) -> list[int]:
        tokens, start, whole, longest = [], 0, self.whole, self.longest
        while start < len(word):
            end = start + min(longest.get(word[start : start + 2], 1), len(word) - start)
            while (token := whole.get(word[start:end])) is None:
                end -= 1
            tokens.append(token)
            start = end
        return tokens

    def merge(self, word: bytes) -> list[int]:
        """The exact tokens: always the lowest-ranked pair merges next, the leftmost of equals."""
        tokens = [self.of_byte[b] for b in word]
        before, after = list(range(-1, len(tokens) - 1)), [*range(1, len(tokens)), -1]
        waiting: list[tuple[int, int, int, int, int]] = []

        def consider(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and (found := self.merges.get((tokens[left], tokens[right]))):
                heapq.heappush(waiting, (found[0], left, right, tokens[left], tokens[right]))

        for k in range(len(tokens) - 1):
            consider(k, k + 1)
        while waiting:
            _, left, right, a, b = heapq.heappop(waiting)
            if tokens[left] != a or tokens[right] != b or after[left] != right:
                continue
            tokens[left], tokens[right] = self.merges[a, b][1], -1
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            consider(before[left], left)
            consider(left, after[left])
        return [t for t in tokens if t >= 0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Tokens of each word as little-endian unsigned 32-bit integers."""
        raw = [w.encode() for w in words]
        tokens = [self.longest_match(w) for w in raw]
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        flat = np.fromiter((t for ts in tokens for t in ts), np.int64, int(sizes.sum()))
        word_of = np.repeat(np.arange(len(words)), sizes)
        inside = np.flatnonzero(word_of[1:] == word_of[:-1])
        wrong = inside[~self.stay_apart(flat[inside], flat[inside + 1])]
        for k in np.unique(word_of[wrong]):
            tokens[k] = self.merge(raw[k])
        return [np.array(ts, "<u4").tobytes() for ts in tokens]


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def read_definition(path: str) -> str:
    """A tokenizer file's content; it is a few megabytes and goes to the tasks with their code."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer_path: str, text_column: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with each text's tokens as little-endian unsigned 32-bit integers in the binary column ``into``.

    The file's added tokens are recognised in texts; none is put around them,
    and nothing is cut off or filled up.  A null text has no tokens, like an
    empty one.  A column that already has the name ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    schema = docs.drop(into).withColumn(into, F.lit(b"")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(shared.value)
        added = {text: np.array([k], "<u4").tobytes() for text, k in vocab.added.items()}
        pieces = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        known: dict[str, bytes] = dict(added)

        def split(text: str | None) -> list[str]:
            if not text:
                return []
            if not pieces or not any(a in text for a in added):
                return SPLIT.findall(text)
            return [w for k, part in enumerate(pieces.split(text)) for w in ([part] if k % 2 else SPLIT.findall(part))]

        for batch in blocks(batches, text_column, PART_BYTES):
            texts = [split(t) for t in batch.column(text_column).to_pylist()]
            new = list(set().union(*texts) - known.keys())
            if len(known) + len(new) > KEPT_WORDS:
                known = dict(added)
                new = list(set().union(*texts) - known.keys())
            known.update(zip(new, vocab.encode_words(new)))
            tokens = pa.array([b"".join(map(known.__getitem__, words)) for words in texts], pa.binary())
            yield with_column(batch, into, tokens)

    return docs.mapInArrow(encode, schema)


def decode_tokens(docs: DataFrame, tokenizer_path: str, tokens_column: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text of each row's tokens in ``into``; bytes that are no UTF-8 become U+FFFD, null tokens null text.

    A column that already has the name ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    schema = docs.drop(into).withColumn(into, F.lit("")).schema

    def text_of(tokens: bytes | None, parts: list[bytes]) -> str | None:
        if tokens is None:
            return None
        return b"".join(map(parts.__getitem__, np.frombuffer(tokens, "<u4").tolist())).decode("utf-8", "replace")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = vocabulary(shared.value).bytes
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                texts = [text_of(t, parts) for t in some.column(tokens_column).to_pylist()]
                yield with_column(some, into, pa.array(texts, pa.string()))

    return docs.mapInArrow(decode, schema)


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [k for k, field in enumerate(batch.schema) if field.name != name]
    return pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), values], names=[*(batch.schema.names[k] for k in kept), name])
