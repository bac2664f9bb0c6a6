"""Token ids of whole texts from a tokenizer file, with a memory of the pieces already encoded."""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np

from tidydesk.llm.common import text_slices

_ODD_SPACE = re.compile(r" \s")
_BEFORE_WORD = re.compile(r" (?=\S)")
#: Pieces kept in a worker's memory, about 200 bytes each.
KEPT_PIECES = 1_000_000
#: Words that are handed to a tokenizer as one text.
WORDS_TOGETHER = 1000


class TextEncoder:
    """Encodes texts to little-endian 32-bit ids, as the file's own library does.

    Byte-level vocabularies never join a space before a word with what stands before it, so such
    texts are cut there and each distinct piece is encoded once. Other files see whole texts.
    """

    def __init__(self, path: str):
        self.known: dict[str, bytes] = {}
        self.whole = True
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._batch = lambda texts: model.encode(texts, num_threads=1)
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self._batch = lambda texts: [x.ids for x in model.encode_batch_fast(texts, add_special_tokens=False)]
            rules = json.loads(Path(path).read_text())
            split = rules["pre_tokenizer"] or {}
            self.whole = not (
                rules["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex") and not split["add_prefix_space"]
                and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in rules["added_tokens"])
            )
            vocabulary = model.get_vocab()
            self.after_space = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
            self.after_space[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True  # how byte-level files write a space

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in self._batch(texts)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word with a space before it. Words go in as one text, where each one's first id begins with its space."""
        ids = np.array(self._batch([" " + " ".join(words)])[0], "<u4")
        starts = np.flatnonzero(self.after_space[ids])
        if len(starts) != len(words):
            return self._encode([" " + word for word in words])
        packed, at = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
        return [packed[i:j] for i, j in zip(at, at[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as bytes; a null text counts as empty."""
        return [ids for part in text_slices(texts) for ids in self._encode_part([text or "" for text in part])]

    def _encode_part(self, texts: list[str]) -> list[bytes]:
        if self.whole:
            return self._encode(texts)
        cut = [_BEFORE_WORD.split(text) if _ODD_SPACE.search(text) else text.split(" ") for text in texts]
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        # Pieces after the first are kept without the space before them, which all of them have.
        new = [piece for piece in set().union(*(parts[1:] for parts in cut)) if piece not in self.known]
        # White space at the start of a piece, and spaces in it, belong together with the space before.
        words = [piece for piece in new if piece and not piece[0].isspace() and " " not in piece]
        for i in range(0, len(words), WORDS_TOGETHER):
            self.known.update(zip(words[i : i + WORDS_TOGETHER], self._encode_words(words[i : i + WORDS_TOGETHER]), strict=True))
        odd = [piece for piece in new if piece not in self.known]
        self.known.update(zip(odd, self._encode([" " + piece for piece in odd]), strict=True))
        first = self._encode([parts[0] for parts in cut])
        return [ids + b"".join(map(self.known.__getitem__, parts[1:])) for ids, parts in zip(first, cut, strict=True)]


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]
