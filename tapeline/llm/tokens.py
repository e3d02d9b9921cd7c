"""Token ids of whole texts, with a public tokenizer of the ``tokenizers`` library.

Most words of a corpus repeat, so each task remembers the ids of the words it
has met and asks the library only for new ones. This is exact for tokenizers
that never join characters across the start of a space, nor a letter with the
full stop or comma after it: the text is cut only before a space that follows
another character than white space, and between a letter or digit and one of
these two marks.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

_CUT = re.compile(r"(?<=\S)(?= )")
#: Where a space or mark does not follow a word, only ``_CUT`` is safe.
_UNSAFE = re.compile(r"[ .,\0](?:(?<=\s )|(?<=[\W_][.,])|(?<=\0))")


class WordCache:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    #: Words remembered at most, about 50 MB. Frequent words come early, so they stay.
    WORDS = 300_000
    #: Words that the library encodes at once; each of its results takes about 1 KB.
    GROUP = 4_096

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.ignores_case = "Lowercase" in str(self.tokenizer.normalizer)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as the library gives them without adding special tokens."""
        known = self.known
        coded, gaps = [], []
        for text in texts:
            words = self._words(text)
            ids = list(map(known.get, words))
            gaps += [(ids, i, words[i]) for i, found in enumerate(ids) if found is None]
            coded.append(ids)
        new = list({word for _, _, word in gaps})
        for at in range(0, len(new), self.GROUP):
            group = new[at:at + self.GROUP]
            for word, found in zip(group, self.tokenizer.encode_batch_fast(group, add_special_tokens=False)):
                known[word] = array("I", found.ids).tobytes()
        for ids, i, word in gaps:
            ids[i] = known[word]
        for word in new[:max(0, len(known) - self.WORDS)]:
            del known[word]
        yield from map(b"".join, coded)

    def _words(self, text: str) -> list[str]:
        # A final capital sigma has two lower cases. Tokens in angle brackets are told by their case.
        if self.ignores_case and "\u03a3" not in text and "<" not in text:
            text = text.lower()
        if _UNSAFE.search(text):
            return _CUT.split(text)
        return text.replace(" ", "\0 ").replace(".", "\0.").replace(",", "\0,").split("\0")


_caches: dict[str, WordCache] = {}


def token_ids(texts: Iterator[str | None], path: str, chars: int = 1 << 20) -> Iterator[bytes]:
    """Ids for a stream of texts, NULL counting as empty, in groups of about ``chars``.

    ``path`` is the tokenizer's file. The cache outlives the task in its worker.
    """
    if path not in _caches:
        _caches[path] = WordCache(path)
    cache, group, size = _caches[path], [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= chars:
            yield from cache.encode(group)
            group, size = [], 0
    yield from cache.encode(group)


def tokenizer_file(name: str) -> str:
    """A tokenizer's path in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
