"""Token ids of whole texts by a public vocabulary, word by distinct word."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from chanscope.llm.text import SPACES, KnownWords, Words, per_text, raw_bytes


def _kinds() -> np.ndarray:
    """1 for ASCII letters, 2 for ASCII punctuation but the apostrophe, which starts suffixes."""
    kinds = np.zeros(256, np.uint8)
    for b in range(33, 127):
        kinds[b] = 1 if chr(b).isalpha() else 0 if chr(b) in "'0123456789" else 2
    return kinds


_KINDS = _kinds()


def letters_apart(data: np.ndarray) -> np.ndarray:
    """Cut between letters and punctuation, where tokenisers by words always split.

    Letters are those of ASCII and, before punctuation, the accented Latin ones.
    """
    kinds = _KINDS[data]
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cut = np.zeros(len(data), bool)
    cut[1:] = ((kinds[:-1] == 1) | accented[:-1]) & (kinds[1:] == 2) | (kinds[:-1] == 2) & (kinds[1:] == 1)
    return cut


@lru_cache(maxsize=4)
def _loaded(vocabulary: str) -> tuple[KnownWords, tuple[bytes, ...]]:
    """The words known to this worker process, and the vocabulary's special tokens."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = tuple(t.content.encode() for t in tokenizer.get_added_tokens_decoder().values())
    return KnownWords(lambda words: [x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]), special


def token_ids(texts: pa.Array, vocabulary: str, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All texts' ids in a row (32-bit), and where each text's ids start (one more than texts).

    ``vocabulary`` is a file of the ``tokenizers`` library that lower-cases texts, drops white
    space and splits words from punctuation, so that the ids of a text are those of its parts.
    ``end_id`` is added after each text.
    """
    known, special = _loaded(vocabulary)
    held = raw_bytes(texts)[0].tobytes()
    whole = any(token in held for token in special)
    words = Words(texts, SPACES, fold_case=not whole, cut=None if whole else letters_apart)
    ids, lengths = known.of(words)
    at = per_text(lengths, words.first)
    if end_id is not None:
        ids = np.insert(ids, at[1:], end_id)
        at = at + np.arange(len(at))
    return ids.astype("<u4", copy=False), at
