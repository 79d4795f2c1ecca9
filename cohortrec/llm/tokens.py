"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Between two such white-space characters a space does not start a new piece.
JOINED_SPACE = re.compile(r"\s \s")
#: The same for Arrow, whose ``\\s`` knows only ASCII.
_SPACES = "[\t-\r\x1c- \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
ANY_JOINED_SPACE = f"{_SPACES} {_SPACES}"
#: Bytes of text whose pieces are looked up together.
TOGETHER = 1 << 22
#: How byte-level vocabularies write a space.
SPACE = "\u0120"


class TextEncoder:
    """Encode texts, keeping the ids of pieces seen before.

    Byte-level tokenizers always begin a new piece at a single space before a
    word, so a text's ids are those of its space-separated pieces in a row.
    Most pieces repeat; only new ones reach the tokenizer.  Texts with runs of
    white space around a space, and all texts of other tokenizers, are encoded
    whole.  ``most_pieces`` bounds the memory kept: half of it holds the pieces
    met last and half those met before them, so that common ones always stay.

    Spark runs one task per core, so the tokenizer's own threads are switched
    off unless ``TOKENIZERS_PARALLELISM`` says otherwise.
    """

    def __init__(self, tokenizer_file: str, most_pieces: int = 800_000):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        split = self.tokenizer.pre_tokenizer
        self.by_piece = (isinstance(split, pre_tokenizers.ByteLevel) and split.use_regex and not split.add_prefix_space
                         and self.tokenizer.normalizer is None)
        # A sign after an ASCII letter opens a piece, unless added tokens have it; so does a letter after a lone line break.
        added = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        signs = [ord(c) for c in string.punctuation + "\n" if c not in added]
        self.is_sign, self.is_letter, self.is_break, self.is_visible = np.zeros((4, 256), bool)
        self.is_sign[signs], self.is_letter[list(string.ascii_letters.encode())] = True, True
        self.is_break[ord("\n")], self.is_visible[0x21:0x7F] = ord("\n") in signs, True
        self.most_pieces = most_pieces
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.opens_piece = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.opens_piece[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(SPACE)]] = True

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces: those of a space and a word in one go, cut again where a token begins with a space."""
        words = [p for p in pieces if p[:1] == " " and not p[1:2].isspace() and len(p) > 1]
        if words:
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, "<u4")
            starts = (4 * np.flatnonzero(self.opens_piece[ids])).tolist()
            if len(starts) == len(words):
                joined = ids.tobytes()
                self.known.update(zip(words, (joined[a:b] for a, b in zip(starts, [*starts[1:], len(joined)]))))
                pieces = pieces.difference(words)
        rest = list(pieces)
        self.known.update(zip(rest, self._whole(rest)))

    def _ids(self, pieces: list[str]) -> list[bytes]:
        ids = list(map(self.known.get, pieces))
        if None in ids:
            new = {p for p, i in zip(pieces, ids) if i is None}
            if len(self.known) + len(new) > self.most_pieces // 2:
                self.known, self.before, new = {}, self.known, set(pieces)
            self.known.update((p, self.before[p]) for p in new if p in self.before)
            self._learn(new.difference(self.known))
            ids = list(map(self.known.__getitem__, pieces))
        return ids

    def __call__(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids; none for NULL or an empty text."""
        if not text:
            return b""
        if not self.by_piece or JOINED_SPACE.search(text):
            return self._whole([text])[0]
        return b"".join(self._ids(text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]))

    def each(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of every text in turn; a piece that many neighbouring texts share is looked up once for all."""
        texts = texts.cast(pa.string()).fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < len(texts):
            most = (ends[first - 1] if first else 0) + TOGETHER
            last = max(first + 1, int(np.searchsorted(ends, most, "right")))
            some = texts.slice(first, last - first)
            yield from self._together(some) if self.by_piece else self._whole(some.to_pylist())
            first = last

    def _together(self, texts: pa.StringArray) -> Iterator[bytes]:
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int32)[texts.offset: texts.offset + len(texts) + 1]
        if bounds[0] == bounds[-1]:
            yield from [b""] * len(texts)
            return
        raw = np.frombuffer(data, np.uint8)[: bounds[-1]]
        opens, letter = raw == ord(" "), self.is_letter[raw]
        opens[1:] |= self.is_sign[raw[1:]] & letter[:-1]
        opens[2:] |= letter[2:] & self.is_break[raw[1:-1]] & self.is_visible[raw[:-2]]
        opens[: bounds[0]] = False
        whole = np.flatnonzero(pc.match_substring_regex(texts, ANY_JOINED_SPACE).to_numpy(zero_copy_only=False))
        for text in whole:
            opens[bounds[text]: bounds[text + 1]] = False
        opens[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        starts = np.flatnonzero(opens)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, bounds[-1]).astype(np.int32)), data)
        pieces = pieces.dictionary_encode()
        place, distinct = pieces.indices.to_numpy(), pieces.dictionary.to_numpy(zero_copy_only=False)
        coded = np.empty(len(distinct), object)
        apart = np.zeros(len(distinct), bool)
        apart[place[np.searchsorted(starts, bounds[whole])]] = True
        for chosen, encode in ((apart, self._whole), (~apart, self._ids)):
            coded[chosen] = encode(distinct[chosen].tolist())
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        ids, at = np.frombuffer(b"".join(coded), "<u4"), np.cumsum(sizes) - sizes
        # Ids of all pieces in a row: each piece's run of ids is copied from where the distinct pieces' ids lie.
        ends = np.cumsum(sizes[place])
        ids = ids[np.repeat(at[place] - ends + sizes[place], sizes[place]) + np.arange(ends[-1])].tobytes()
        cuts = (4 * np.append(0, ends)[np.searchsorted(starts, bounds)]).tolist()
        yield from (ids[a:b] for a, b in zip(cuts, cuts[1:]))


@cache
def shared_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per Python worker, so that later tasks find the pieces that earlier ones met."""
    return TextEncoder(tokenizer_file)
