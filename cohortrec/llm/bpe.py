"""Byte-pair encoding and decoding with the vocabulary of a byte-level tokenizer file.

A word is a contiguous row of parts beside a row of ranks, at which neighbouring
parts would merge.  Its lowest rank is found by scanning the row, the boundary
there is deleted, and only the ranks on either side are looked up again.  All new
words of a batch take each step together, as rows of one array.  Scanning suits
words, which are short; a piece of more than ``SHORT`` bytes keeps its ranks in a
heap instead, with the same result.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortrec.llm.tokens import JOINED_SPACE

#: Pieces of at most this many bytes are merged by scanning.
SHORT = 256
#: Characters of a text that are split into words at a time.
BLOCK = 1 << 20
#: Words that are looked up, and array cells that are merged, at a time.
WORDS = 1 << 17
CELLS = 1 << 19
#: A new piece always begins at a lone space before a word.
WORD_START = re.compile(r"(?<=\S)(?= \S)")
#: Byte-level pieces: English endings, letters, digits or other signs with one space before them, and white space.
PIECE = regex.compile(r"'(?:[sdmt]|ll|re|ve)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words of scripts whose characters are the same in every Unicode version that the libraries follow.
SETTLED = re.compile("[\0-\u052F]*")
NO_MERGE = np.iinfo(np.int32).max


def byte_characters() -> list[str]:
    """How byte-level vocabularies write each byte: visible Latin-1 characters as they are, the others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(0x100)]


class BytePairCodec:
    """Encode and decode texts as the tokenizer of ``tokenizer_file`` does without adding special tokens.

    Added tokens (such as an end-of-text mark) are recognised in texts, as the
    file says.  Ids of short words are kept, at most about ``most_words`` of them.
    """

    def __init__(self, tokenizer_file: str, most_words: int = 250_000):
        from tokenizers.pre_tokenizers import ByteLevel

        with open(tokenizer_file, encoding="utf-8") as file:
            config = json.load(file)
        model, split, added = config["model"], config["pre_tokenizer"] or {}, config["added_tokens"]
        plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if (model["type"] != "BPE" or not plain or config["normalizer"] or split.get("type") != "ByteLevel"
                or split["add_prefix_space"] or not split["use_regex"]
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in added)):
            raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
        self.split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        vocabulary, characters = model["vocab"], byte_characters()
        self.byte_ids = np.array([vocabulary[c] for c in characters], np.int64)
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        # The same merges as sorted arrays, for many lookups at a time; the last entry matches no pair.
        rows = sorted(((a << 32) + b, *merge) for (a, b), merge in self.merges.items())
        self.pairs, self.ranks, self.merged = np.array([*rows, (np.iinfo(np.int64).max, NO_MERGE, 0)], np.int64).T.copy()

        self.added = {t["content"]: np.array(t["id"], "<u4").tobytes() for t in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")" if added else "((?!))")
        byte = {character: b for b, character in enumerate(characters)}
        self.bytes = {i: bytes(map(byte.__getitem__, token)) for token, i in vocabulary.items() if token not in self.added}
        self.bytes |= {t["id"]: t["content"].encode() for t in added}
        self.most_words = most_words
        self.known: dict[str, bytes] = dict(self.added)

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each pair of parts; a negative part merges with none."""
        pair = (left << 32) + right
        at = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs[at] == pair) & (right >= 0), self.ranks[at], NO_MERGE), self.merged[at]

    def merge_short(self, parts: np.ndarray) -> np.ndarray:
        """Merge each row of ``parts``, which -1 fills up at the end, as far as it goes."""
        done, rows = np.full_like(parts, -1), np.arange(len(parts))
        width = parts.shape[1]
        parts = np.pad(parts, ((0, 0), (0, 1)), constant_values=-1)
        ranks = np.full_like(parts, NO_MERGE)
        ranks[:, :width] = self._lookup(parts[:, :-1], parts[:, 1:])[0]
        columns = np.arange(width)
        while len(rows):
            at = ranks.argmin(1)
            open_ = ranks[np.arange(len(rows)), at] < NO_MERGE
            if not open_.all():
                done[rows[~open_]] = parts[~open_, :width]
                rows, parts, ranks, at = rows[open_], parts[open_], ranks[open_], at[open_]
            every = np.arange(len(rows))
            merged = self._lookup(parts[every, at], parts[every, at + 1])[1]
            # Delete the boundary: everything after it moves up by one.
            kept = columns + (columns > at[:, None])
            parts[:, :width] = np.take_along_axis(parts, kept, 1)
            ranks[:, :width] = np.take_along_axis(ranks, kept, 1)
            parts[every, at] = merged
            ranks[every, at] = self._lookup(merged, parts[every, at + 1])[0]
            inner = np.flatnonzero(at)
            ranks[inner, at[inner] - 1] = self._lookup(parts[inner, at[inner] - 1], merged[inner])[0]
        return done

    def merge_long(self, parts: list[int]) -> list[int]:
        """Merge one piece of any length, in time that grows little faster than the piece."""
        size = len(parts)
        parts, after, before = [*parts, -1], [*range(1, size + 1), size], list(range(-1, size))
        heap = [(self.merges[pair][0], at, *pair) for at, pair in enumerate(zip(parts, parts[1:])) if pair in self.merges]
        heapq.heapify(heap)
        while heap:
            _, at, left, right = heapq.heappop(heap)
            gone = after[at]
            if parts[at] != left or parts[gone] != right:
                continue  # one of the two has merged since
            parts[at], parts[gone], after[at] = self.merges[left, right][1], -1, after[gone]
            before[after[at]] = at
            for first in (before[at], at):
                pair = (parts[first], parts[after[first]]) if first >= 0 else None
                if pair in self.merges:
                    heapq.heappush(heap, (self.merges[pair][0], first, *pair))
        return [part for part in parts if part >= 0]

    def _merge(self, raw: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces of ``lengths`` bytes that make up ``raw``, and how many each has."""
        symbols = self.byte_ids[np.frombuffer(raw, np.uint8)]
        starts = np.cumsum(lengths) - lengths
        ids, counts = np.full(len(raw), -1), np.zeros(len(lengths), np.int64)
        classes = (0, 4, 8, 16, 32, 64, 128, SHORT)
        for shorter, width in zip(classes, classes[1:]):
            chosen = np.flatnonzero((lengths > shorter) & (lengths <= width))
            for at in range(0, len(chosen), CELLS // width):
                some = chosen[at: at + CELLS // width]
                inside = np.arange(width) < lengths[some, None]
                places = starts[some, None] + np.arange(width)
                parts = self.merge_short(np.where(inside, symbols[np.where(inside, places, 0)], -1))
                ids[places[inside]] = parts[inside]
                counts[some] = (parts >= 0).sum(1)
        for piece in np.flatnonzero(lengths > SHORT):
            start = starts[piece]
            parts = self.merge_long(symbols[start: start + lengths[piece]].tolist())
            ids[start: start + len(parts)], counts[piece] = parts, len(parts)
        return ids[ids >= 0], counts

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of new words.  Those that begin with a lone space are cut into pieces in one go."""
        joined = [w for w in words if w[0] == " " and not w[1:2].isspace() and len(w) > 1]
        settled = list(filter(SETTLED.fullmatch, joined))
        order = settled + list(words.difference(settled))
        lengths = [len(piece.encode()) for piece in PIECE.findall("".join(settled))]
        for word in order[len(settled):]:
            lengths += [len(piece) for piece, _ in self.split(word)]  # a character for each byte
        lengths = np.array(lengths, np.int64)
        ids, counts = self._merge("".join(order).encode(), lengths)
        word_ends = np.cumsum([len(w.encode()) for w in order])
        ends = 4 * np.cumsum(counts)[np.searchsorted(np.cumsum(lengths), word_ends)]
        raw = ids.astype("<u4").tobytes()
        return {w: raw[a:b] for w, a, b in zip(order, [0, *ends.tolist()], ends.tolist())}

    def _words(self, text: str) -> Iterator[list[str]]:
        """The text in stretches that tokens never cross, a block at a time."""
        start = 0
        while start < len(text):
            found = WORD_START.search(text, start + BLOCK)
            end = found.start() if found else len(text)
            block = text[start:end]
            # Without white space around a space, every space opens a piece, and plain splitting is faster.
            plain = "\0" not in block and not JOINED_SPACE.search(block)
            yield [w for w in block.replace(" ", "\0 ").split("\0") if w] if plain else WORD_START.split(block)
            start = end

    def _encode_words(self, stretches: list[tuple[int, list[str]]], ids: list[list[bytes]]) -> None:
        """Add the ids of each ``(text number, words)`` to those of its text."""
        new = {w for _, words in stretches for w in words if w not in self.known}
        if len(self.known) + len(new) > self.most_words:
            self.known = dict(self.added)
            new = {w for _, words in stretches for w in words}.difference(self.added)
        self.known.update(self._learn(new))
        for number, words in stretches:
            ids[number].append(b"".join(map(self.known.__getitem__, words)))
        for word in new:
            if len(word) > SHORT:
                del self.known[word]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; none for NULL or an empty one."""
        ids, waiting, size = [], [], 0
        for number, text in enumerate(texts):
            ids.append([])
            for n, stretch in enumerate(self.added_pattern.split(text or "")):
                for words in [[stretch]] if n % 2 else self._words(stretch):
                    waiting.append((number, words))
                    size += len(words)
                    if size > WORDS:
                        self._encode_words(waiting, ids)
                        waiting, size = [], 0
        self._encode_words(waiting, ids)
        return list(map(b"".join, ids))

    def decode(self, ids: bytes | None) -> str:
        """The text of little-endian ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        parts = map(self.bytes.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())
        return b"".join(parts).decode("utf-8", "replace")


@cache
def shared_codec(tokenizer_file: str) -> BytePairCodec:
    """One codec per Python worker, so that later tasks find the words that earlier ones met."""
    return BytePairCodec(tokenizer_file)


def encode(text: Column, tokenizer_file: str) -> Column:
    """Ids of each whole text as little-endian unsigned 32-bit integers (binary); NULL and empty texts have none."""

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = shared_codec(tokenizer_file)
        for texts in batches:
            yield pd.Series(codec.encode(texts), dtype=object)

    return encoded(text)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text of ids in the form that :func:`encode` gives; NULL ids are those of an empty text."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = shared_codec(tokenizer_file)
        for rows in batches:
            yield rows.map(codec.decode)

    return decoded(ids)
