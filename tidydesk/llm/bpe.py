"""Byte-pair encoding with word ends, merged in rounds over many words at once.

The symbols of all words lie in one flat array. Each round looks up every adjacent pair by binary
search in the sorted pair keys, takes the lowest-ranked pair of each word, and merges it wherever
that word has it, until no word has a known pair.
"""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path
from unicodedata import normalize

import numpy as np
import regex

from tidydesk.llm.common import text_slices

#: White space as tokenizers define it: Python's, without the four separator control characters.
_SPACE = regex.compile(r"[^\S\x1c-\x1f]+")
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")

#: Words kept in a worker's memory.
KEPT_WORDS = 1_000_000


@lru_cache(1)
def byte_letters() -> str:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in plain else next(others)) for b in range(256))


class WordBpe:
    """Encoder and decoder for a tokenizer file of lower-cased words with an end-of-word suffix."""

    def __init__(self, path: str):
        rules = json.loads(Path(path).read_text())
        model, vocabulary = rules["model"], rules["model"]["vocab"]
        self.end = model["end_of_word_suffix"]
        self.names = {i: name for name, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.names.update((i, name) for name, i in self.special.items())
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.split_words = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters = byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters], np.int64)
        self.last = np.array([vocabulary[c + self.end] for c in letters], np.int64)
        pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in model["merges"]], np.int64)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, pairs[order, 2]
        self.known: dict[str, tuple[bytes, str]] = {}

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of each word, given as UTF-8 bytes and not empty."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        flat = np.frombuffer(b"".join(words), np.uint8)
        word = np.repeat(np.arange(len(words)), lengths)
        symbols = self.inner[flat]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[flat[ends]]
        done_ids, done_words = [], []
        while len(symbols):
            key = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = (self.keys[at] == key) & (word[:-1] == word[1:])
            rank = np.where(found, self.ranks[at], len(self.keys))
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(np.append(rank, len(self.keys)), starts)
            of_word = np.repeat(best, np.diff(np.append(starts, len(word))))
            open_ = of_word < len(self.keys)
            done_ids.append(symbols[~open_])
            done_words.append(word[~open_])
            take = found & (rank == of_word[:-1])
            take = self._apart(take)
            symbols[:-1][take] = self.merged[at[take]]
            keep = open_
            keep[1:] &= ~take
            symbols, word = symbols[keep], word[keep]
        ids, word = np.concatenate([[], *done_ids]).astype("<u4"), np.concatenate([[], *done_words]).astype(np.int64)
        ids = ids[np.argsort(word, kind="stable")]
        return np.split(ids, np.cumsum(np.bincount(word, minlength=len(words)))[:-1]) if words else []

    @staticmethod
    def _apart(take: np.ndarray) -> np.ndarray:
        """Of pairs that overlap, as in a run of one letter, every second one, from the left."""
        at = np.flatnonzero(take)
        if len(at) > 1 and (np.diff(at) == 1).any():
            run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
            take = np.zeros_like(take)
            take[at[(at - run_start) % 2 == 0]] = True
        return take

    def _words(self, piece: str) -> list[bytes | int]:
        """What a piece of text without white space is cut into: words as bytes, special tokens as ids."""
        out: list[bytes | int] = []
        for part in self.split_special.split(piece):
            if part in self.special:
                out.append(self.special[part])
            elif part:
                low = normalize("NFC", part)
                # The tokenizer lowers letter by letter, without the special form of a last sigma.
                low = "".join(map(str.lower, low)) if "Σ" in low else low.lower()
                out += [word.encode() for word in self.split_words.findall(low)]
        return out

    def _learn(self, pieces: list[str]) -> None:
        cut = [self._words(piece) for piece in pieces]
        words = list({w for parts in cut for w in parts if isinstance(w, bytes)})
        ids = {w: x.tobytes() for w, x in zip(words, self.merge(words), strict=True)}
        for piece, parts in zip(pieces, cut, strict=True):
            joined = b"".join(ids[w] if isinstance(w, bytes) else np.array([w], "<u4").tobytes() for w in parts)
            self.known[piece] = joined, self.decode(joined)

    def decode(self, ids: bytes) -> str:
        """The names of little-endian 32-bit ids, joined by spaces, word ends and special tokens included."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, str]]:
        """Ids of each text as bytes, and the text they decode to. Null texts are empty.

        White space is dropped, so the distinct pieces between it are encoded once and remembered.
        """
        return [found for part in text_slices(texts) for found in self._encode_part([text or "" for text in part])]

    def _encode_part(self, texts: list[str]) -> list[tuple[bytes, str]]:
        cut = [_SPACE.split(text) if _SEPARATORS.search(text) else text.split() for text in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        self._learn([piece for piece in set().union(*cut) if piece not in self.known])
        out = []
        for pieces in cut:
            found = list(map(self.known.__getitem__, pieces))
            out.append((b"".join([x[0] for x in found]), " ".join([x[1] for x in found if x[1]])))
        return out


@lru_cache(4)
def word_bpe(path: str) -> WordBpe:
    """This process's encoder for a tokenizer file."""
    return WordBpe(path)
