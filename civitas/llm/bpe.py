"""Byte-level BPE inside tasks: token ids per text, and exact token counts of every prefix."""

from __future__ import annotations

import json
import os
import re

import numpy as np

#: How byte-level BPE splits text before it merges bytes.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The fast library gives up on a million white-space characters in a row; half as many are left to the tokenizer.
LONG_SPACE = 500_000
#: So many results are kept by a worker.
CACHED = 800_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary, and its byte.

    Printable Latin-1 bytes stand for themselves; the others take the letters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class Encoder:
    """Token ids of texts as the tokenizer gives them, without added special tokens.

    The merges run in the ``tiktoken`` library over the same vocabulary, which is several times
    faster on words that are rarely repeated; texts that hold the string of a special token go
    through the tokenizer itself."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer, self.letters = Tokenizer.from_str(definition), byte_letters()
        self.special = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
        self.vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes([self.letters[c] for c in t]): n for t, n in self.vocabulary.items() if t not in self.special}
        self.fast = Encoding("bytes", pat_str=PIECE, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> list[int]:
        """The ids of a text without the string of a special token."""
        if len(text) >= LONG_SPACE and any(m.end() - m.start() >= LONG_SPACE for m in re.finditer(r"\s+", text)):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        special = any(s in text for s in self.special)
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids if special else self.ids(text)
        return np.array(ids, "<u4").tobytes()


class PrefixCounter(Encoder):
    """Exact token counts of every prefix, by dynamic programming over the prefixes.

    The tokens of a prefix that ends inside token n of the text are those of a shorter prefix, which
    ends some tokens before n, and those of the characters since then. How far back that is depends on
    the tokens there: if encoding the characters from token m on begins with token m itself, nothing
    before changes. Mostly the token just before n is enough, and where a new word begins, not even
    that matters. So the count of a prefix is the number of whole tokens before it plus a small number
    that only depends on the last few tokens; these numbers are kept and reused."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.bytes_of = {n: bytes([self.letters[c] for c in t]) for t, n in self.vocabulary.items() if t not in self.special}
        # tokens that begin a word whatever is before; that begin with a space; that end in a visible character
        self.begins, self.spaced, self.visible = (np.zeros(max(self.bytes_of, default=0) + 1, bool) for _ in range(3))
        for n, t in self.bytes_of.items():
            self.spaced[n], self.visible[n] = t[:1] == b" ", 32 < t[-1] < 127
            self.begins[n] = self.spaced[n] and 32 < t[1:2].ljust(1)[0] < 127
        self.any_visible = self.vocabulary["a"]
        self.forget()

    def forget(self) -> None:
        """Start with no kept results. ``pairs``, sorted, are those of ``known`` that whole arrays of
        tokens are looked up in; ``steps`` holds the results of all of them in a row."""
        self.known: dict[int | tuple[int, ...], bytes | None] = {}
        self.arranged = 0
        self.pairs, self.lengths, self.starts, self.steps = np.array([-1]), np.array([0]), np.array([0]), np.zeros(1, "i1")

    def arrange(self) -> None:
        """Bring ``pairs`` up to date with ``known``."""
        self.arranged = len(self.known)
        kept = sorted((pair, steps) for pair, steps in self.known.items() if steps is not None and isinstance(pair, int))
        if kept:
            self.pairs, self.lengths = np.array([p for p, _ in kept]), np.array([len(s) for _, s in kept])
            self.starts, self.steps = np.cumsum(self.lengths) - self.lengths, np.frombuffer(b"".join([s for _, s in kept]), "i1")

    def beyond(self, tokens: tuple[int, ...], first: bool) -> bytes | None:
        """For each character that ends in the last of ``tokens``: how many tokens the prefix up to it
        has beyond those before that last one, as signed bytes. None if earlier tokens are needed;
        ``first`` tells that there are none."""
        before = b"".join([self.bytes_of[n] for n in tokens[:-1]])
        whole = before + self.bytes_of[tokens[-1]]
        if whole[0] & 0xC0 == 0x80:
            return None
        out = []
        for end in range(len(before) + 1, len(whole) + 1):
            try:
                text = whole[:end].decode()
            except UnicodeDecodeError:  # ends inside a character
                continue
            if len(text) == 1 and text.isspace() and not first:  # it may merge with white space before it
                return None
            ids = self.fast.encode_ordinary(text)
            if not first and ids[0] != tokens[0] and not self.begins[tokens[0]]:
                return None
            out.append((len(ids) - len(tokens) + 1) & 255)
        return bytes(out)

    def around(self, ids: list[int], n: int) -> bytes:
        """``beyond`` for token n of a text, with as many tokens before it as needed."""
        start = n - 1
        while True:
            start = max(0, start - 1)
            tokens = tuple(ids[start : n + 1])
            key = tokens if start else (-1, *tokens)  # -1: nothing before
            if key not in self.known:
                self.known[key] = self.beyond(tokens, start == 0)
            if (found := self.known[key]) is not None:
                return found

    def prefixes(self, text: str) -> bytes:
        """The change of the token count at each character of ``text``, as signed bytes."""
        for special in self.special:
            if special in text:
                return self.around_special(text, special)
        ids, known = self.ids(text), self.known
        if not ids:
            return b""
        if len(known) > CACHED:
            self.forget()
            known = self.known
        elif len(known) > self.arranged * 1.5 + 1000:
            self.arrange()
        array = np.array(ids, np.int64)
        # before a space, one visible character is as good as another
        before = np.where(self.visible[array[:-1]] & self.spaced[array[1:]], self.any_visible, array[:-1])
        pairs = np.append(-2, before << 32 | array[1:])  # the first token has none before it
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        new = np.flatnonzero(self.pairs[at] != pairs)
        lengths, starts, single = self.lengths[at], self.starts[at], []
        for n, pair in zip(new.tolist(), pairs[new].tolist()):
            if n and pair not in known:
                known[pair] = self.beyond((pair >> 32, ids[n]), False)
            steps = known[pair] if n else None
            if steps is None:
                steps = known.get(tuple(ids[n - 2 : n + 1])) if n > 2 else None
            single.append(self.around(ids, n) if steps is None else steps)
        lengths[new] = list(map(len, single))
        ends = np.cumsum(lengths)
        place = np.arange(ends[-1])
        counts = self.steps.take(place + np.repeat(starts - ends + lengths, lengths), mode="clip").astype(np.int64)
        own = np.zeros(len(ids), bool)
        own[new] = True
        counts[np.repeat(own, lengths)] = np.frombuffer(b"".join(single), "i1")
        counts += np.repeat(np.arange(len(ids)), lengths)
        return np.diff(counts, prepend=0).astype("i1").tobytes()

    def around_special(self, text: str, special: str) -> bytes:
        """The same for a text with the string of a special token, which counts as text until its last
        character makes it one token."""
        *before, rest = text.split(special)
        out = []
        for part in before:
            own, more = self.prefixes(part), self.prefixes(part + special[:-1])
            last = 1 + sum(np.frombuffer(own, "i1").tolist()) - sum(np.frombuffer(more, "i1").tolist())
            out += [more, bytes([last & 255])]
        return b"".join([*out, self.prefixes(rest)])
