"""Token ids of whole texts under a byte-level BPE vocabulary file of the tokenizers library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .pieces import PieceCodes, word_cuts

VOCABULARY = "byte_bpe_50k.json"

#: Words whose ids a process remembers: the more, the faster. They take about 200 bytes each.
KNOWN_WORDS = 600_000

#: A word of Latin letters, with or without the space before it: always one unit of the split pattern.
_WORD = re.compile("[ ]?[A-Za-zÀ-ÖØ-öø-ɏ]+").fullmatch


def vocabulary_text(tokenizer_dir: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary file's text, to be sent along with a job's functions. The folder may
    default to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself where it is visible
    in Latin-1, else the next free letter from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def text_coder(vocabulary: str, known_words: int = KNOWN_WORDS) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A coder of texts for this process, with the library's ids: all ids in a row, and where each text's end.

    Special tokens written out in a text are one id each, as the library has it. Texts with one
    are given to it whole.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    model, letters = tokenizer.model, _byte_letters()
    blank = letters[ord(" ")]

    def spelled(word: str) -> str:
        if word.isascii():  # only the space before it is written otherwise
            return blank + word[1:] if word[0] == " " else word
        return word.encode().decode("latin-1").translate(letters)

    def encode(pieces: list[str]) -> list[list[int]]:
        words = [bool(_WORD(p)) for p in pieces]
        rest = iter(tokenizer.encode_batch_fast([p for p, w in zip(pieces, words, strict=True) if not w],
                                                add_special_tokens=False))
        return [[t.id for t in model.tokenize(spelled(p))] if w
                else next(rest).ids for p, w in zip(pieces, words, strict=True)]

    plain = PieceCodes(encode, word_cuts, known_words)
    special = [token["content"] for token in json.loads(vocabulary)["added_tokens"]]

    def code(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, ends = plain(texts)
        found = np.zeros(len(texts), bool)
        for token in special:
            found |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        if not found.any():
            return ids, ends
        parts = np.split(ids, ends[:-1])
        tokenizer.encode_special_tokens = False
        for k in np.flatnonzero(found).tolist():
            parts[k] = np.array(tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids, np.int32)
        tokenizer.encode_special_tokens = True
        return np.concatenate(parts), np.cumsum([len(p) for p in parts])

    return code
