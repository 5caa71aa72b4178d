"""Byte-pair encoding of whole columns of texts, and decoding, with numpy.

Texts are cut into words, and each distinct word of a slice is encoded once. A greedy longest match
proposes tokens for all words together. Merging yields exactly these tokens when no merge could have
joined two neighbours before they were complete, so every adjacent pair is tested for that at once.
Only words with a failing pair are merged step by step, by merge rank.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex

from ticktally.llm.arrow import offsets_of, ragged, string_buffers, text_slices

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
#: Larger slices repeat more of their words.
_SLICE_BYTES = 2 << 20
_NEVER = np.iinfo(np.int32).max
#: What a word takes with it when it starts with an apostrophe: 's 't 'm 'd and 're 've 'll.
_ONE_LETTER = [ord(x) for x in "stmd"]
_TWO_LETTERS = [(ord(x), ord(y)) for x, y in ("re", "ve", "ll")]


def read_vocabulary(path: str) -> str:
    """The tokenizer file as text, to be sent to the tasks; its size does not depend on any data."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> Codec:
    """The codec of a tokenizer file's text, built once in each Python worker."""
    return Codec(json.loads(vocabulary))


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """Class of every code point by its Unicode category."""
    classes = np.full(0x110000, _OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, kind in ((r"\p{L}+", _LETTER), (r"\p{N}+", _NUMBER), (r"\p{White_Space}+", _SPACE)):
        for found in regex.finditer(pattern, every):
            classes[ord(found[0][0]) : ord(found[0][-1]) + 1] = kind
    return classes


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a visible letter: itself, or one from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [x for x in range(256) if x not in shown]
    return {chr(x): x for x in shown} | {chr(256 + k): x for k, x in enumerate(hidden)}


@dataclass
class _Pieces:
    """Byte strings back to back."""

    data: np.ndarray
    offsets: np.ndarray


class Codec:
    """Encodes and decodes with a byte-level BPE tokenizer file (no normalizer, no truncation)."""

    def __init__(self, file: dict) -> None:
        model = file["model"]
        if model["type"] != "BPE" or file.get("normalizer") or (file.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("only byte-level BPE tokenizers without a normalizer are supported")
        self.special = {x["content"]: x["id"] for x in file.get("added_tokens", [])}
        letters = _byte_letters()
        spelled = {i: bytes(letters[x] for x in word) for word, i in model["vocab"].items() if all(x in letters for x in word)}
        self.size = max([*model["vocab"].values(), *self.special.values()]) + 1
        strings = [spelled.get(i, b"") for i in range(self.size)]
        for word, i in self.special.items():
            strings[i] = word.encode()
        self.tokens = _Pieces(np.frombuffer(b"".join(strings), np.uint8), offsets_of(np.array([len(x) for x in strings])))
        self._read_merges(model)
        special = set(self.special.values())
        self._spelled = {x: i for i, x in spelled.items() if i not in special}

    def _read_merges(self, model: dict) -> None:
        vocab, merges = model["vocab"], [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        left, right, made = (np.array(x, np.int64) for x in zip(*((vocab[a], vocab[b], vocab[a + b]) for a, b in merges), strict=True))
        if len(np.unique(made)) != len(made):
            raise ValueError("a token that several merges make is not supported")
        ranks = np.arange(len(made))
        self.rank = np.full(self.size, -1, np.int64)
        self.left, self.right = np.arange(self.size), np.arange(self.size)
        self.rank[made], self.left[made], self.right[made] = ranks, left, right
        self.merge_rank, self.made = np.append(ranks, _NEVER), made
        self._build_pairs(left * self.size + right)
        self.bytes = np.zeros(256, np.int64)
        for letter, byte in _byte_letters().items():
            self.bytes[byte] = vocab[letter]

    def _build_pairs(self, keys: np.ndarray) -> None:
        """Hash table from pairs of tokens to merges; a taken slot passes a pair on to the next one."""
        self.shift = np.uint64(62 - len(keys).bit_length())
        self.slot_key = np.full((1 << (64 - int(self.shift))) + len(keys), -1, np.int64)
        self.slot_merge = np.full(len(self.slot_key), len(keys), np.int64)
        merge, slot = np.arange(len(keys)), self._slots(keys)
        while len(merge):
            free = self.slot_key[slot] < 0
            self.slot_key[slot[free]] = keys[merge[free]]
            placed = self.slot_key[slot] == keys[merge]
            self.slot_merge[slot[placed]] = merge[placed]
            merge, slot = merge[~placed], slot[~placed] + 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """``child[node, byte]``, the next node, and the token that ends at each node.

        Nodes from ``len(child)`` on have no children. Only encoding needs it.
        """
        spelled = self._spelled
        prefixes = {x[:k] for x in spelled for k in range(len(x))}
        nodes = {x: k for k, x in enumerate(sorted(prefixes, key=len))}
        inner = len(nodes)
        for x in spelled:
            nodes.setdefault(x, len(nodes))
        child = np.full((inner, 256), -1, np.int32)
        accept = np.full(len(nodes), -1, np.int32)
        for x, node in nodes.items():
            if x:
                child[nodes[x[:-1]], x[-1]] = node
            accept[node] = spelled.get(x, -1)
        return child, accept

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts back to back, and where each text's ids start; null is an empty text.

        A special token's string in a text becomes that token, as tokenizers do by default.
        """
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for _, part in text_slices(texts, _SLICE_BYTES):
            found, starts = self._encode_slice(part)
            ids.append(found)
            counts.append(np.diff(starts))
        return np.concatenate(ids), offsets_of(np.concatenate(counts))

    def decode(self, ids: np.ndarray) -> bytes:
        """Text of the ids in UTF-8; bytes that form no character become U+FFFD."""
        starts = self.tokens.offsets[ids]
        data = self.tokens.data[ragged(starts, self.tokens.offsets[ids + 1] - starts)].tobytes()
        try:
            data.decode()
        except UnicodeDecodeError:
            return data.decode(errors="replace").encode()
        return data

    def decode_packed(self, packed: pa.Array) -> pa.Array:
        """Texts of ids packed as little-endian unsigned 32-bit integers; null stays null."""
        return pa.array([None if x is None else self.decode(np.frombuffer(x, "<u4")) for x in packed.to_pylist()], pa.binary()).cast(pa.string())

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, rows = string_buffers(texts)
        marks = self._special_places(data)
        cuts = np.unique(np.concatenate([rows, *[[a, b] for a, b, _ in marks]])) if marks else np.unique(rows)
        starts = self._word_starts(data, cuts)
        for a, b, _ in marks:
            starts = starts[(starts <= a) | (starts >= b)]
        words = pa.Array.from_buffers(
            pa.string(), len(starts), [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)]
        ).dictionary_encode()
        index = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        tokens, offsets = self._encode_words(*string_buffers(words.dictionary))
        counts = np.diff(offsets)[index]
        if marks:
            places = np.searchsorted(starts, [a for a, _, _ in marks])
            counts[places] = 1
            found = tokens[np.minimum(ragged(offsets[index], counts), len(tokens) - 1)]
            found[offsets_of(counts)[places]] = [i for _, _, i in marks]
        else:
            found = tokens[ragged(offsets[index], counts)]
        return found.astype(np.uint32), offsets_of(counts)[np.searchsorted(starts, rows)]

    def _special_places(self, data: np.ndarray) -> list[tuple[int, int, int]]:
        whole, found = data.tobytes(), []
        for word, i in self.special.items():
            at = whole.find(mark := word.encode())
            while at >= 0:
                found.append((at, at + len(mark), i))
                at = whole.find(mark, at + len(mark))
        return sorted(found)

    @staticmethod
    def _word_starts(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Byte positions where words start. Texts, and parts between special tokens, start at cuts.

        A word is a run of letters, of numbers or of other marks with the space before it, or white
        space without the last character that stands before something else.
        """
        if not len(data):
            return np.zeros(0, np.int64)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        places = np.flatnonzero((data & 0xC0) != 0x80)
        kind = _character_classes()[points]
        n = len(points)
        first = np.zeros(n + 1, bool)
        first[np.searchsorted(places, cuts)] = True
        first[n] = True
        run = first.copy()
        run[1:n] |= kind[1:] != kind[:-1]
        start = run[:n].copy()
        inner = ~first[1:n]
        start[1:] &= ~(inner & (points[:-1] == 0x20) & (kind[1:] != _SPACE))
        start[:-1] |= inner & (kind[:-1] == _SPACE) & (kind[1:] != _SPACE)
        quotes = np.flatnonzero(start & (points == 0x27))
        quotes = quotes[(quotes + 1 < n) & ~first[np.minimum(quotes + 1, n)]]
        if len(quotes):
            one = points[quotes + 1]
            two = np.where((quotes + 2 < n) & ~first[np.minimum(quotes + 2, n)], points[np.minimum(quotes + 2, n - 1)], 0)
            taken = np.isin(one, _ONE_LETTER) + 2 * np.any([(one == a) & (two == b) for a, b in _TWO_LETTERS], axis=0)
            quotes, taken = quotes[taken > 0], taken[taken > 0]
            start[quotes + 1] = False
            after = quotes + 1 + taken
            start[after[after < n]] = True
        return places[start]

    def _encode_words(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of distinct words back to back, and where each word's tokens start."""
        tokens, owner = self._longest_matches(data, rows)
        same = owner[1:] == owner[:-1]
        pairs, where = np.unique((tokens[:-1] * self.size + tokens[1:])[same], return_inverse=True)
        fails = ~self._compatible(pairs // self.size, pairs % self.size)[where]
        wrong = np.zeros(len(rows) - 1, bool)
        wrong[owner[1:][same][fails]] = True
        if wrong.any():
            redo = np.flatnonzero(wrong)
            exact, place = self._merge(data, rows[redo], rows[redo + 1])
            keep = ~wrong[owner]
            tokens, owner = np.concatenate([tokens[keep], exact]), np.concatenate([owner[keep], redo[place]])
            order = np.argsort(owner, kind="stable")
            tokens, owner = tokens[order], owner[order]
        return tokens, np.searchsorted(owner, np.arange(len(rows)))

    def _longest_matches(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest tokens of all words in step, and the word of each."""
        child, accept = self._trie
        inner = len(child)
        word = np.flatnonzero(np.diff(rows))
        at, end = rows[word].copy(), rows[word + 1]
        node, best, best_at = np.zeros(len(word), np.int64), np.full(len(word), -1, np.int64), at.copy()
        found, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(word):
            able = (at < end) & (node < inner)
            step = np.where(able, child[np.where(able, node, 0), data[np.minimum(at, len(data) - 1)]], -1)
            moves = step >= 0
            node = np.where(moves, step, 0)
            at = np.where(moves, at + 1, best_at)
            token = np.where(moves, accept[node], -1)
            best_at = np.where(token >= 0, at, best_at)
            if not moves.all():
                found.append(best[~moves])
                owners.append(word[~moves])
            best = np.where(token >= 0, token, np.where(moves, best, -1))
            live = moves | (at < end)
            if not live.all():
                word, at, end, node, best, best_at = (x[live] for x in (word, at, end, node, best, best_at))
        found, owners = np.concatenate(found), np.concatenate(owners)
        order = np.argsort(owners, kind="stable")
        return found[order], owners[order]

    def _lookup(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The merge that joins each pair of tokens; the number of merges where none does."""
        keys = a * self.size + b
        slot = self._slots(keys)
        found, merge = self.slot_key[slot], self.slot_merge[slot]
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        while len(open_):
            slot[open_] += 1
            found[open_], merge[open_] = self.slot_key[slot[open_]], self.slot_merge[slot[open_]]
            open_ = open_[(found[open_] != keys[open_]) & (found[open_] >= 0)]
        return merge

    def _compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves a and b apart when they stand side by side.

        Undoes the merges inside both tokens, latest first, and looks at each pair that met at the
        border meanwhile. A merge of that pair spoils a and b if it ranks before the merges that
        took its two halves away; on a tie the one further left goes first.
        """
        good = np.ones(len(a), bool)
        open_ = np.arange(len(a))
        until_a, until_b = np.full(len(a), _NEVER, np.int64), np.full(len(a), _NEVER, np.int64)
        while len(open_):
            rank = self.merge_rank[self._lookup(a, b)]
            spoilt = (rank < until_a) & (rank <= until_b) & (rank != _NEVER)
            good[open_[spoilt]] = False
            made_a, made_b = self.rank[a], self.rank[b]
            undo_a = made_a > made_b
            until_a = np.where(undo_a, made_a, until_a)
            until_b = np.where(undo_a, until_b, made_b)
            live = ~spoilt & ((made_a >= 0) | (made_b >= 0))
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            a, b, until_a, until_b, open_ = (x[live] for x in (a, b, until_a, until_b, open_))
        return good

    def _merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging: in each word, again and again, all places of its lowest-ranking pair."""
        lengths = ends - starts
        tokens, word = self.bytes[data[ragged(starts, lengths)]], np.repeat(np.arange(len(starts)), lengths)
        done, owners = [], []
        rank = self._ranks(tokens, word)
        while len(tokens):
            heads = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[heads, len(word)])
            lowest = np.repeat(np.minimum.reduceat(rank, heads), sizes)
            ended = lowest == _NEVER
            if ended.any():
                done.append(tokens[ended])
                owners.append(word[ended])
                tokens, word, rank, lowest = (x[~ended] for x in (tokens, word, rank, lowest))
                if not len(tokens):
                    break
            places = self._every_other(np.flatnonzero(rank == lowest))
            tokens[places] = self.made[rank[places]]
            keep, stale = np.ones(len(tokens), bool), np.zeros(len(tokens) + 1, bool)
            keep[places + 1] = False
            stale[places] = True
            before = places - 1
            before -= ~keep[before]
            stale[before] = True
            tokens, word, rank, stale = tokens[keep], word[keep], rank[keep], stale[:-1][keep]
            redo = np.flatnonzero(stale)
            rank[redo] = self._ranks(tokens, word, redo)
        tokens, word = np.concatenate(done), np.concatenate(owners)
        order = np.argsort(word, kind="stable")
        return tokens[order], word[order]

    def _ranks(self, tokens: np.ndarray, word: np.ndarray, places: np.ndarray | None = None) -> np.ndarray:
        """Merge rank of the pair that starts at each place; never across words."""
        places = np.arange(len(tokens)) if places is None else places
        after = np.minimum(places + 1, len(tokens) - 1)
        rank = self.merge_rank[self._lookup(tokens[places], tokens[after])]
        return np.where((after > places) & (word[after] == word[places]), rank, _NEVER)

    @staticmethod
    def _every_other(places: np.ndarray) -> np.ndarray:
        """Of places that follow each other directly, whose pairs overlap, the first, third, ..."""
        count = np.arange(len(places))
        follows = np.r_[False, np.diff(places) == 1]
        if not follows.any():
            return places
        return places[(count - np.maximum.accumulate(np.where(follows, 0, count))) % 2 == 0]
