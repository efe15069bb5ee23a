"""Tokenizing by pieces: most pieces of a text have been seen before, so their ids are looked up."""

from __future__ import annotations

import numpy as np
import tokenizers
from tokenizers import Tokenizer

from tuneloop.llm.keys import BASE, SpanKeys

# What a byte can be: white space, a letter or digit, a full stop or comma.
SPACE, WORD, STOP = 1, 2, 4
KIND = np.zeros(256, np.uint8)
KIND[[*b"\t\n\v\f\r "]], KIND[[*b".,"]] = SPACE, STOP
KIND[[c for c in range(128) if chr(c).isalnum()]] = WORD
# The last bytes of the white space beyond ASCII, of two and of three bytes.
WIDE_SPACE = [np.array([int.from_bytes(chr(c).encode()) for c in chars]) for chars in (
    (0x85, 0xA0), (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))]


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Where a byte-level tokenizer always splits: at white space that follows something else,
    and between a letter or digit and a full stop or comma."""
    kind = KIND[data]
    space = (kind[1:] == SPACE) & (kind[:-1] != SPACE)
    wide = np.flatnonzero(space & (data[:-1] >= 128))
    last = (data[wide].astype(np.int64) | data[wide - 1].astype(np.int64) << 8 | data[wide - 2].astype(np.int64) << 16)
    space[wide[np.isin(last & 0xFFFF, WIDE_SPACE[0]) | np.isin(last, WIDE_SPACE[1])]] = False
    return np.flatnonzero(space | ((kind[1:] == STOP) & (kind[:-1] == WORD))) + 1


class PieceEncoder:
    """Encodes texts piece by piece and remembers pieces by 64-bit keys.

    New pieces are encoded in one go, held apart by one of the tokenizer's own
    special tokens, before and after which it always splits. Once the known pieces and their
    ids take ``limit`` bytes, they are forgotten.
    """

    def __init__(self, tokenizer: str, limit: int = 64 << 20):
        self.tokenizer, self.limit = Tokenizer.from_str(tokenizer), limit
        self.bits = np.uint64(64 - max(8, (limit // 16).bit_length() - 1))
        marks = [(i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items()
                 if t.special and not (t.lstrip or t.rstrip or t.single_word)]
        self.mark_id, self.mark = marks[0] if marks else (None, None)
        self._forget()

    def _forget(self) -> None:
        """Start with one entry that no piece has."""
        self.keys, self.ends, self.ids = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint32)
        self.place = np.zeros(1 << (64 - int(self.bits)), np.int32)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_new(self, new: list[str]) -> list[np.ndarray]:
        """The ids of each piece."""
        if self.mark is None:
            return self._ids(new)
        apart = [self.mark in p for p in new]
        alone = iter(self._ids([p for p, a in zip(new, apart) if a]))
        ids = self._ids([self.mark.join(["", *(p for p, a in zip(new, apart) if not a), ""])])[0]
        at = np.flatnonzero(ids == self.mark_id).tolist()
        joined = (ids[i + 1:j] for i, j in zip(at, at[1:]))
        return [next(alone if a else joined) for a in apart]

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The entry of each key, or 0. A key has two places, as another may have taken the first."""
        entry = self.place[keys >> self.bits]
        other = np.flatnonzero(self.keys[entry] != keys)
        entry[other] = second = self.place[(keys[other] * BASE) >> self.bits]
        entry[other[self.keys[second] != keys[other]]] = 0
        return entry

    def _learn(self, keys: np.ndarray, new: list[str]) -> None:
        found = self._encode_new(new)
        entry = np.arange(len(self.keys), len(self.keys) + len(keys), dtype=np.int32)
        self.keys = np.concatenate([self.keys, keys])
        self.ends = np.concatenate([self.ends, len(self.ids) + np.cumsum([len(x) for x in found])])
        self.ids = np.concatenate([self.ids, *found])
        first = keys >> self.bits
        self.place[np.where(self.place[first] == 0, first, (keys * BASE) >> self.bits)] = entry

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text, as ``tokenizer.encode`` gives them without special tokens."""
        raw = [t.encode() for t in texts]
        joined, ends = b"".join(raw), np.cumsum([len(t) for t in raw])
        if not joined:
            return [np.zeros(0, np.uint32) for _ in texts]
        if self.keys.nbytes + self.ends.nbytes + self.ids.nbytes > self.limit:
            self._forget()
        data = np.frombuffer(joined, np.uint8)
        new = np.zeros(len(data) + 1, bool)
        new[piece_starts(data)] = new[0] = new[ends] = True
        cuts = np.flatnonzero(new)
        keys = SpanKeys(data).keys(cuts[:-1], cuts[1:])
        entry = self._find(keys)
        missing = np.flatnonzero(entry == 0)
        if len(missing):
            names, first, of = np.unique(keys[missing], return_index=True, return_inverse=True)
            entry[missing] = len(self.keys) + of
            first = missing[first]
            self._learn(names, [joined[a:b].decode() for a, b in zip(cuts[first].tolist(), cuts[first + 1].tolist())])
        begin = self.ends[entry - 1]
        size = self.ends[entry] - begin
        total = np.cumsum(size)
        ids = self.ids[np.arange(total[-1]) + np.repeat(begin - (total - size), size)]
        return np.split(ids, np.r_[0, total][np.searchsorted(cuts, ends[:-1])])


def worker_encoder(tokenizer: str) -> PieceEncoder:
    """The encoder of this Python worker, which keeps what it knows from one task to the next.

    It is held by the tokenizers module, because this package may reach a task by value, without its state.
    """
    held = vars(tokenizers).setdefault("_worker_encoders", {})
    if tokenizer not in held:
        held.clear()
        held[tokenizer] = PieceEncoder(tokenizer)
    return held[tokenizer]
