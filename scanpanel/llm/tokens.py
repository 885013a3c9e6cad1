"""Whole texts to token ids with a public tokenizer file."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

#: Words whose ids an encoder remembers; beyond that it starts anew.
REMEMBERED = 300_000
#: Characters whose words are looked up together; one longer text is looked up alone.
STEP_CHARS = 2_000_000
#: Letters that such a tokenizer reads as one piece whatever their case, and the marks after them as another.
_PLAIN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<mark>[!-&(-/:-@\[-`{-~]*)$"
_STEM = re.compile("[a-zß-öø-ÿ]+")


def tokenizer_text(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The contents of a tokenizer file; by default the named one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit integers.

    A tokenizer that drops white space encodes every word for itself.  Texts
    repeat most of their words, so each different word of a step is looked up
    once, and its letters are encoded once and remembered.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._ends = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        for token, i in self._tokenizer.get_vocab().items():
            self._ends[i] = token.endswith("</w>")
        one, two, both, word, marks, ended = self._ids(["Is it", "a-b.", "Is it\t\n\v\f\r a-b.", "End", "?!&", "End?!&"])
        self._wordwise = bool(self._ends.any()) and one + two == both and word + marks == ended
        self._known: dict[str, bytes] = {}
        # Lower-case letters need no normalizing and no search for marks, which take half of the time.
        self._short = Tokenizer(self._tokenizer.model)
        self._short.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        letters = [chr(i) for i in range(256) if _STEM.fullmatch(chr(i))]
        sample = [" ".join([*letters, "".join(letters), "".join(letters[::-1])])]
        if self._ids(sample, self._short) != self._ids(sample):
            self._short = self._tokenizer

    def _ids(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[bytes]:
        found = (tokenizer or self._tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _learn(self, words: list[str]) -> None:
        """Remember new words: plain ones many at a time, told apart by their last tokens, others one by one."""
        plain, single = [], []
        for word in words:
            (plain if _STEM.fullmatch(word) else single).append(word)
        for i in range(0, len(plain), 200):
            some = plain[i : i + 200]
            (ids,) = self._ids([" ".join(some)], self._short)
            ends = np.flatnonzero(self._ends[np.frombuffer(ids, dtype="<u4")]) + 1
            if len(ends) == len(some):
                cuts = [0, *(ends * 4).tolist()]
                self._known.update((w, ids[a:b]) for w, a, b in zip(some, cuts, cuts[1:]))
            else:
                single += some
        self._known.update(zip(single, self._ids(single)))

    def _looked_up(self, words: pa.Array) -> pa.Array:
        """The ids of each word, by way of the different ones."""
        coded = words.dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([w for w in different if w not in self._known])
        return pa.array([self._known[w] for w in different], pa.large_binary()).take(coded.indices)

    def _step(self, texts: list[str]) -> list[bytes]:
        if len(self._known) > REMEMBERED:
            self._known.clear()
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        coded = split.values.dictionary_encode()
        parts = pc.extract_regex(coded.dictionary, _PLAIN)
        stems = self._looked_up(pc.coalesce(pc.utf8_lower(pc.struct_field(parts, "stem")), coded.dictionary))
        marks = self._looked_up(pc.coalesce(pc.struct_field(parts, "mark"), pa.scalar("", pa.large_string())))
        ids = pc.binary_join_element_wise(stems, marks, pa.scalar(b"", pa.large_binary())).take(coded.indices)
        _, places, data = ids.buffers()
        cuts = np.frombuffer(places, dtype=np.int64)[split.offsets.to_numpy()].tolist()
        return [data[a:b].to_pybytes() for a, b in zip(cuts, cuts[1:])]

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self._wordwise:
            return self._ids(texts)
        out, first, size = [], 0, 0
        for i, text in enumerate(texts):
            if size and size + len(text) > STEP_CHARS:
                out += self._step(texts[first:i])
                first, size = i, 0
            size += len(text)
        return out + self._step(texts[first:])


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The encoder of a worker process, which keeps its words from one task to the next.

    Tasks already run side by side, so it uses no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition)
