"""Tokenise whole corpora with a tokenizer file, encoding each distinct piece once.

Byte-pair encoders never merge across the gaps their split pattern leaves, and
there is always such a gap before a space that starts a word and between a
letter and a stop mark.  Texts are cut
there, each distinct piece of a task is encoded once by the library, and the
ids are put back in order: the same ids as encoding every text whole, several
times faster on natural text.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from .text import prefix_hash, ranges, span_hash

# Bytes that certainly start a character other than white space: visible ASCII
# and the lead bytes of U+00C0 to U+07FF.
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0x21:0x7F] = True
_SOLID = _VISIBLE.copy()
_SOLID[0xC3:0xE0] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[list(b".,;:!?)")] = True

# A piece that holds this is encoded on its own; others are joined by it.
SEPARATOR = "<|endoftext|>"
JOINED = 512
CALL = 16

# Text encoded in one go; shorter slices look up the remembered pieces more often.
ENCODE_BYTES = 1 << 20

# Distinct pieces remembered by one Python worker (about 40 bytes each).
KNOWN_PIECES = 1_000_000


@lru_cache(maxsize=4)
def tokenizer(path: str):
    # Spark runs one worker for each core; threads of its own would only keep more memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this worker process; it keeps what earlier tasks have encoded."""
    return PieceEncoder(path)


class PieceEncoder:
    """Ids of many texts; pieces seen before in this process are not encoded again."""

    def __init__(self, path: str):
        self.tok = tokenizer(path)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and id counts of distinct pieces, many pieces to one call of the library."""
        mark = self.tok.token_to_id(SEPARATOR)
        plain = [i for i, p in enumerate(pieces) if "<|" not in p] if mark is not None else []
        alone = sorted(set(range(len(pieces))) - set(plain)) if len(plain) < len(pieces) else []
        texts = [SEPARATOR.join(pieces[i] for i in plain[k:k + JOINED]) for k in range(0, len(plain), JOINED)]
        # A few texts to a call: the library holds about 200 bytes for each token at hand.
        got = [np.array(e.ids, np.uint32) for k in range(0, len(texts), CALL)
               for e in self.tok.encode_batch_fast(texts[k:k + CALL], add_special_tokens=False)]
        size = np.zeros(len(pieces), np.int64)
        flat = []
        for k, ids in enumerate(got):
            gaps = np.flatnonzero(ids == mark)
            size[plain[k * JOINED:(k + 1) * JOINED]] = np.diff(np.concatenate([[-1], gaps, [len(ids)]])) - 1
            flat.append(ids[ids != mark])
        if not alone:
            return np.concatenate(flat), size
        order = np.array(plain + alone)
        for i in alone:
            flat.append(np.array(self.tok.encode(pieces[i], add_special_tokens=False).ids, np.uint32))
            size[i] = len(flat[-1])
        ids = np.concatenate(flat)
        at = np.empty(len(pieces), np.int64)
        at[order] = np.cumsum(size[order]) - size[order]
        return ids[ranges(at, size)], size

    def encode(self, buf: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the rows in ``buf`` one after another, and each row's id count."""
        rows = len(offs) - 1
        if not len(buf):
            return np.zeros(0, np.uint32), np.zeros(rows, np.int64)
        space = np.flatnonzero(buf[1:-1] == 32) + 1
        space = space[_SOLID[buf[space + 1]] & (_VISIBLE[buf[space - 1]] | (buf[space - 1] >= 0x80))]
        cut = np.zeros(len(buf) + 1, dtype=bool)
        cut[space] = True
        stop = np.flatnonzero(_STOP[buf[1:]]) + 1
        accent = (buf[stop - 1] >= 0x80) & (buf[stop - 1] != 0x97) & (buf[stop - 1] != 0xB7) & (buf[stop - 2] == 0xC3)
        cut[stop[_LETTER[buf[stop - 1]] | accent]] = True
        cut[offs] = True
        cut[-1] = True
        bounds = np.flatnonzero(cut)
        s, e = bounds[:-1], bounds[1:]
        keys = span_hash(prefix_hash(buf), s, e)
        coded = pa.array(keys).dictionary_encode()
        distinct, inverse = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        first = np.empty(len(distinct), np.int64)
        first[inverse[::-1]] = np.arange(len(keys) - 1, -1, -1)
        where = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = where < len(self.keys)
        known[inside] = self.keys[where[inside]] == distinct[inside]
        new = np.flatnonzero(~known)
        if len(new):
            raw = buf.tobytes()
            ids, size = self._encode([raw[a:b].decode("utf-8", "replace")
                                      for a, b in zip(s[first[new]].tolist(), e[first[new]].tolist())])
            order = np.argsort(distinct[new])
            at = (len(self.ids) + np.cumsum(size) - size)[order]
            self.ids = np.concatenate([self.ids, ids])
            into, fresh = where[new][order], distinct[new][order]
            self.keys = np.insert(self.keys, into, fresh)
            self.at = np.insert(self.at, into, at)
            self.size = np.insert(self.size, into, size[order])
            where = np.searchsorted(self.keys, distinct)
        at, size = self.at[where][inverse], self.size[where][inverse]
        out = self.ids[ranges(at, size)]
        total = np.zeros(len(size) + 1, np.int64)
        np.cumsum(size, out=total[1:])
        edge = np.searchsorted(s, offs)
        if len(self.keys) > KNOWN_PIECES:
            self._forget()
        return out, np.diff(total[edge])
