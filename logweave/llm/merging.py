"""Byte-pair merges of many words at once, in rounds over flat numpy arrays."""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex

from logweave.llm.bpe import DOTTED_I, LATIN_END, REMEMBERED_CHARS, chunks, codec, pack_ids

NEVER = np.iinfo(np.int32).max
# Stretches with more symbols take one merge at a time from a queue: a round costs as much as the whole stretch.
LONG_STRETCH = 1_000
# Ends a chunk among packed ids; ids are too small to look like it.
MARK = b"\xff" * 4
# Texts are encoded together until they hold so many chunks.
CHUNKS_AT_ONCE = 200_000


class MergeTable:
    """Which neighbouring symbols merge, into what, and in what order of preference."""

    def __init__(self, symbols: int, merges: Iterable[tuple[int, int, int, int]]):
        """``symbols`` is above every symbol; ``merges`` are (left, right, merged symbol, rank), lower ranks first."""
        self.symbols = symbols
        table = np.array(sorted((left * symbols + right, made, rank) for left, right, made, rank in merges), np.int64)
        self.keys = table[:, 0]
        self.made, self.ranks = np.append(table[:, 1], 0).astype(np.int32), np.append(table[:, 2], NEVER).astype(np.int32)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Position of each pair in the pair table; its last entry stands for pairs that spell no piece."""
        keys = left.astype(np.int64) * self.symbols + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[np.minimum(at, len(self.keys) - 1)] == keys, at, len(self.keys))

    def rounds(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every stretch of ``symbols`` (they begin at ``starts``) until it holds no pair. Returns the last
        symbols and where in the input each began."""
        merged = symbols.copy()
        alive = np.ones(len(symbols), bool)
        where, symbols = np.arange(len(symbols)), symbols.copy()
        none = len(self.keys)
        pair = np.append(self.pairs(symbols[:-1], symbols[1:]), none)
        pair[starts[1:] - 1] = none
        while len(symbols):
            rank = self.ranks[pair]
            lowest = np.minimum.reduceat(rank, starts)
            lengths = np.diff(starts, append=len(symbols))
            going = lowest < NEVER
            if not going.all():  # finished stretches leave
                stay = np.repeat(going, lengths)
                symbols, where, pair, rank = symbols[stay], where[stay], pair[stay], rank[stay]
                lengths, lowest = lengths[going], lowest[going]
                starts = np.cumsum(lengths) - lengths
                if not len(symbols):
                    break
            best = np.flatnonzero(rank == np.repeat(lowest, lengths))
            stretch = np.searchsorted(starts, best, "right") - 1
            best = best[np.diff(stretch, prepend=-1) > 0]  # the leftmost of each stretch
            symbols[best] = merged[where[best]] = self.made[pair[best]]
            alive[where[best + 1]] = False
            pair[best] = none
            keep = np.ones(len(symbols), bool)
            keep[best + 1] = False
            symbols, where, pair = symbols[keep], where[keep], pair[keep]
            starts = starts - np.arange(len(starts))  # each stretch lost one symbol
            best = best - np.arange(len(best))
            ends = np.append(starts[1:], len(symbols)) - 1
            for left in (best[best < ends], best[best > starts] - 1):
                pair[left] = self.pairs(symbols[left], symbols[left + 1])
        return merged[alive], np.flatnonzero(alive)

    def queue(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for one long stretch, its pairs waiting in a queue ordered by rank and place."""
        none, count = len(self.keys), len(symbols)
        current, after, before = symbols.tolist(), [*range(1, count), -1], [*range(-1, count - 1)]
        queue = [(int(self.ranks[p]), i, int(self.made[p]), current[i], current[i + 1])
                 for i, p in enumerate(self.pairs(symbols[:-1], symbols[1:]).tolist()) if p < none]
        heapq.heapify(queue)
        while queue:
            _, i, piece, left, right = heapq.heappop(queue)
            j = after[i]
            if current[i] != left or j < 0 or current[j] != right:
                continue  # one of the two was merged before
            current[i], current[j], after[i] = piece, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0:
                    p = int(self.pairs(np.array([current[a]]), np.array([current[b]]))[0])
                    if p < none:
                        heapq.heappush(queue, (int(self.ranks[p]), a, int(self.made[p]), current[a], current[b]))
        last = np.array(current)
        return last[last >= 0], np.flatnonzero(last >= 0)

    def merge(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`rounds` for all stretches but the longest, which take :meth:`queue`."""
        lengths = np.diff(starts, append=len(symbols))
        short = lengths <= LONG_STRETCH
        if short.all():
            return self.rounds(symbols, starts)
        parts = [(last, at + where) for at, n in zip(starts[~short], lengths[~short]) for last, where in [self.queue(symbols[at : at + n])]]
        if short.any():
            inside = np.flatnonzero(np.repeat(short, lengths))
            last, where = self.rounds(symbols[inside], np.cumsum(lengths[short]) - lengths[short])
            parts.append((last, inside[where]))
        last, where = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(where, kind="stable")
        return last[order], where[order]


class WordEncoder:
    """Ids of texts by a tokenizers JSON file with word-end suffixes and a byte-level alphabet. All words that a batch
    of texts brings anew are merged together. Texts are remembered by their chunks between white space."""

    def __init__(self, spec: str, remembered: int):
        self.exact, self.remembered = codec(spec, 1_000), remembered
        model = json.loads(spec)["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        letters = [chr(self.exact.letters[b]) for b in range(256)]
        self.inner, self.final = (np.array([vocab[c + end] for c in letters], np.int32) for end in ("", suffix))
        self.merges = MergeTable(len(vocab), ((*pair, vocab[left + right.removesuffix(suffix) + suffix * right.endswith(suffix)], rank)
                                              for (left, right), (pair, rank) in zip(model["merges"], self.exact.rank.items())))
        self.word = regex.compile(f"{self.exact.word_pattern.pattern}|\n")
        # Chunks with special tokens or letters beyond Latin go one by one.
        special = "".join(f"|{re.escape(token)}" for token in self.exact.special)
        self.rare = re.compile(f"[^\0-{chr(ord(LATIN_END) - 1)}]|{DOTTED_I}{special}")
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {"\n": MARK}

    def merge_words(self, words: list[str]) -> None:
        """Remember the packed ids of new words."""
        spelled = [w.encode() for w in words]
        lengths = np.array([len(w) for w in spelled])
        letters = np.frombuffer(b"".join(spelled), np.uint8)
        ends = np.cumsum(lengths)
        symbols = self.inner[letters]
        symbols[ends - 1] = self.final[letters[ends - 1]]
        ids, where = self.merges.merge(symbols, ends - lengths)
        packed, borders = ids.astype("<u4").tobytes(), [0, *(4 * np.searchsorted(where, ends)).tolist()]
        self.words.update(zip(words, [packed[a:b] for a, b in zip(borders, borders[1:])]))

    def learn(self, new: list[str]) -> list[bytes]:
        """Packed ids of chunks, none empty."""
        joined = "\n".join(new)
        rare = {c: pack_ids(self.exact.encode_chunk(c)) for c in new if self.rare.search(c)} if self.rare.search(joined) else {}
        if rare:
            joined = "\n".join("" if c in rare else c for c in new)
        words = self.word.findall(joined.lower())
        if len(self.words) > self.remembered:
            self.words = {"\n": MARK}
        if unseen := list(set(words) - self.words.keys()):
            self.merge_words(unseen)
        packed = b"".join(map(self.words.__getitem__, words)).split(MARK)
        return [rare.get(c, p) for c, p in zip(new, packed)] if rare else packed

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Per text its ids as little-endian unsigned 32-bit numbers."""
        batch, borders = [], [0]
        for text in texts:
            batch += chunks(text or "")
            borders.append(len(batch))
            if len(batch) >= CHUNKS_AT_ONCE:
                yield from self.encode_chunks(batch, borders)
                batch, borders = [], [0]
        yield from self.encode_chunks(batch, borders)

    def encode_chunks(self, batch: list[str], borders: list[int]) -> Iterator[bytes]:
        packed = list(map(self.known.get, batch))
        if unknown := [i for i, ids in enumerate(packed) if ids is None]:
            new = list({batch[i] for i in unknown})
            learnt = dict(zip(new, self.learn(new)))
            for i in unknown:
                packed[i] = learnt[batch[i]]
            if len(self.known) > self.remembered:
                self.known = {}
            self.known.update((c, ids) for c, ids in learnt.items() if len(c) <= REMEMBERED_CHARS)
        for start, end in zip(borders, borders[1:]):
            yield b"".join(packed[start:end])


@lru_cache(maxsize=1)
def word_encoder(spec: str, remembered: int) -> WordEncoder:
    """One encoder for each worker process, which remembers the ids of about so many chunks and words."""
    return WordEncoder(spec, remembered)
