"""Token ids of whole texts for a lower-casing BPE tokenizer with word ends.

Plain Latin text is cut into words as the tokenizer cuts it, and each distinct
word is encoded once, until ``forget`` is called. Any other text, and text with
special tokens in it, goes through the tokenizer as a whole.
"""

from __future__ import annotations

import os
import re
import struct

import numpy as np

FILE = "word_bpe_49k.json"
#: Characters that normalisation leaves alone but for case and white space.
PLAIN = re.compile("[\t-\r -~¡-§©«¬®°±¶·»¿-įı-ž–-…]*")
#: The tokenizer's own split pattern, for those characters in lower case.
WORD = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ž]+|[0-9]|[^\\sa-z0-9ß-öø-ž]+")
#: Words, and chunks between white space, that are remembered before memory starts anew.
WORDS, CHUNKS = 700_000, 300_000


class _Remembered(dict):
    def __init__(self, make, most: int):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        self[key] = value = self.make(key)
        return value


class WordIds:
    """Ids of a text as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.bytes_as_text = {b: c for b, c in enumerate(_byte_characters())}
        self.words = _Remembered(self._word, WORDS)
        self.chunks = _Remembered(lambda chunk: b"".join(map(self.words.__getitem__, WORD.findall(chunk))), CHUNKS)

    def _word(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.bytes_as_text)
        ids = [t.id for t in self.model.tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def of_text(self, text: str) -> bytes:
        if PLAIN.fullmatch(text) and "<|" not in text:
            return b"".join(map(self.chunks.__getitem__, text.lower().split()))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def forget(self) -> None:
        """Free the remembered words. A Python worker lives on after a task, and other jobs need its memory."""
        self.words.clear()
        self.chunks.clear()


def _byte_characters() -> list[str]:
    """The character by which byte-level BPE writes each byte: its own if printable, else the next from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


_loaded: dict[str, WordIds] = {}


def word_ids(path: str | None = None) -> WordIds:
    """The worker's tokenizer for this file, by default the one in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], FILE)
    return _loaded.get(path) or _loaded.setdefault(path, WordIds(path))
