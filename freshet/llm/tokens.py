"""Token ids of whole texts, encoding every distinct word once for as long as it stays in a cache."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from freshet.llm.text import slices, span_hashes

#: Distinct words that a Python worker remembers, and the longest remembered encoding.
CACHE_SLOTS, CACHE_WIDTH = 1 << 22, 8

#: Words encoded at once; the tokenizer's own results take many times the memory of the ids.
WORDS_TOGETHER = 2048


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes with a `tokenizers` file, word by word.

    A text is cut before each white-space character that follows a visible ASCII character, and
    between an ASCII letter and a comma or full stop. A pre-tokenizer that never joins characters
    across such places, as those of byte-level and word-end BPE vocabularies, gives the same ids
    for the pieces as for the whole text.
    """

    def __init__(self, path: str):
        # Spark runs a task on every core already; threads of the tokenizer only add memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        """Start with an empty cache, whose memory is taken up as it fills."""
        self.keys = np.zeros(CACHE_SLOTS, np.uint64)
        self.sizes = np.zeros(CACHE_SLOTS, np.uint8)
        self.ids = np.zeros((CACHE_SLOTS, CACHE_WIDTH), np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)

    def _encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[list[int]]:
        raw, out = data.tobytes(), []
        for i in range(0, len(starts), WORDS_TOGETHER):
            part = slice(i, i + WORDS_TOGETHER)
            texts = [raw[a:b].decode() for a, b in zip(starts[part].tolist(), ends[part].tolist(), strict=True)]
            out += [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return out

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the offsets of each text's ids."""
        cut = np.zeros(len(data) + 1, bool)
        if len(data):
            space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
            cut[1:-1] = space[1:] & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
            letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)
            cut[1:-1] |= ((data[1:] == 0x2C) | (data[1:] == 0x2E)) & letter[:-1]
        cut[offsets] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes = span_hashes(data, starts, ends) | np.uint64(1)
        slots = (hashes >> np.uint64(32)).astype(np.int64) % CACHE_SLOTS

        new, first = np.unique(hashes[self.keys[slots] != hashes], return_index=True)
        first = np.flatnonzero(self.keys[slots] != hashes)[first]
        encoded = self._encode_words(data, starts[first], ends[first])
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        # Of the new words that share a slot, one stays; the others and long ones are placed by hand.
        fits = np.flatnonzero(sizes <= CACHE_WIDTH)
        rows = np.zeros((len(fits), CACHE_WIDTH), self.ids.dtype)
        rows[np.arange(CACHE_WIDTH) < sizes[fits, None]] = [i for k in fits.tolist() for i in encoded[k]]
        at = slots[first[fits]]
        self.keys[at], self.sizes[at], self.ids[at] = new[fits], sizes[fits], rows

        held = self.keys[slots] == hashes
        lengths = np.where(held, self.sizes[slots], 0).astype(np.int64)
        loose = np.flatnonzero(~held)
        source = np.searchsorted(new, hashes[loose])
        missing = source >= len(new)
        source[missing] = 0
        missing |= (new[source] != hashes[loose]) if len(new) else True
        if missing.any():  # pushed out by a new word of this very slice
            again = loose[missing]
            more = self._encode_words(data, starts[again], ends[again])
            source[missing] = len(encoded) + np.arange(len(more))
            encoded += more
        lengths[loose] = [len(encoded[k]) for k in source.tolist()]

        places = np.zeros(len(starts) + 1, np.int64)
        np.cumsum(lengths, out=places[1:])
        kept = slots[held]
        out = self.ids[kept][np.arange(CACHE_WIDTH) < self.sizes[kept, None]]
        if len(loose):
            everything = np.empty(places[-1], self.ids.dtype)
            from_cache = np.repeat(held, lengths)
            everything[from_cache] = out
            everything[~from_cache] = [i for k in source.tolist() for i in encoded[k]]
            out = everything
        return out, places[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a Python worker, kept between tasks."""
    return Encoder(path)


def encoded(column, path: str, end_id: int):
    """Runs of texts of a column: (first row, ids of all, offsets by text), each text closed by `end_id`."""
    for row, data, offsets in slices(column):
        ids, places = encoder(path).encode(data, offsets)
        yield row, np.insert(ids, places[1:], end_id), places + np.arange(len(places))
