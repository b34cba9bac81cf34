"""Texts to token ids with a word-level BPE vocabulary, at a fraction of the tokenizer's own cost.

The tokenizer never joins characters across white space, so a text's ids are
the ids of its words in order.  Words repeat, so their ids are remembered per
Python worker, within a limit of memory.  Texts and vocabularies for which this shortcut does not
hold go through the tokenizer as a whole.
"""

from __future__ import annotations

import os
import sys
import types
from unicodedata import normalize

# Bytes that remembered words and their pieces take in a worker before they are forgotten, and what each takes besides.
REMEMBERED, PER_WORD = 200_000_000, 180
# The same where memory is short, and how many marks by hash tell which words were asked for before.
REMEMBERED_SHORT, MARKS = 40_000_000, 1 << 22
# The pieces into which the vocabulary's own pre-tokenizer splits a lower-cased word.
WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
# Characters from here on may be newer than the tokenizer's tables, so it splits such words itself.
FIRST_UNSURE = "\u0250"
# A vocabulary that treats this text word by word as expected does so with all texts.
PROBE = "It'S the naïve 1st <a> test:\n\tÉté_42's end, I'll say... \u00a0x"
# Special tokens stand in texts as <|...|>; the other characters are spaces to Python's split() but not to the tokenizer.
NOT_BY_WORD = ("<|", "\x1c", "\x1d", "\x1e", "\x1f")


def vocabulary_path(path: str | None) -> str:
    """`path`, or the word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def text_encoder(path: str | None = None, save_memory: bool = False):
    """A function from a text to its ids as little-endian unsigned 32-bit bytes.

    One encoder per vocabulary lives in a module object of the worker process:
    functions reach executors by value, so a plain global would be lost after each task.
    With `save_memory` it remembers words in a fifth of the memory and takes about a fifth longer.
    """
    path = vocabulary_path(path)
    kept = sys.modules.setdefault("_seqferry_encoders", types.ModuleType("_seqferry_encoders"))
    if not hasattr(kept, "by_path"):
        kept.by_path = {}
    if (path, save_memory) not in kept.by_path:
        kept.by_path[path, save_memory] = _make_encoder(path, save_memory)
    return kept.by_path[path, save_memory]


class Remembered(dict):
    """Results of a function from strings to bytes, in `REMEMBERED` bytes at most.

    When half of that is full, only what was asked for since then is kept.  With `save_memory` the limit is
    `REMEMBERED_SHORT`, and a result is kept once it is asked for again, as most words of a large corpus are rare.
    """

    def __init__(self, function, save_memory: bool = False):
        self.function, self.size, self.older = function, 0, {}
        self.most, self.marks = (REMEMBERED_SHORT, bytearray(MARKS)) if save_memory else (REMEMBERED, None)

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value, mark = self.function(key), hash(key) % MARKS
            if self.marks and not self.marks[mark]:
                self.marks[mark] = 1
                return value
        self.size += len(key) + len(value) + PER_WORD
        if 2 * self.size > self.most:
            self.older, self.size, self.marks = dict(self), 0, self.marks and bytearray(MARKS)
            self.clear()
        self[key] = value
        return value


def _make_encoder(path: str, save_memory: bool):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    import regex
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model
    split_word = regex.compile(WORD_PIECES).findall
    # Byte-level vocabularies write a byte as its Latin-1 character if that is visible, else as the next one from 256 on.
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    visible = {b: 256 + i for i, b in enumerate(hidden)}

    def whole(text: str) -> bytes:
        return b"".join([i.to_bytes(4, "little") for i in tokenizer.encode(text, add_special_tokens=False).ids])

    def piece_ids(piece: str) -> bytes:
        characters = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(visible)
        return b"".join([t.id.to_bytes(4, "little") for t in model.tokenize(characters)])

    def word_ids(word: str) -> bytes:
        if not word.isascii():
            return whole(word) if max(word) >= FIRST_UNSURE else b"".join(map(piece_ids, split_word(normalize("NFC", word).lower())))
        lowered = word.lower()
        pieces = [lowered] if lowered.isalpha() else split_word(lowered)
        return piece_ids(word) if pieces == [word] else b"".join(map(words.__getitem__, pieces))

    words = Remembered(word_ids, save_memory)

    def by_word(text: str) -> bytes:
        return b"".join(map(words.__getitem__, text.split()))

    def encode(text: str | None) -> bytes:
        if not text:
            return b""
        return whole(text) if any(mark in text for mark in NOT_BY_WORD) else by_word(text)

    return encode if by_word(PROBE) == whole(PROBE) else lambda text: whole(text) if text else b""
