"""Byte-level BPE token ids of texts, and token counts of all their prefixes.

For prefix counts a text is cut where nothing the tokenizer does can reach
across: before white space that follows another character.  The same pieces
come back all the time, so each worker keeps what it learned about them; the
table is emptied when it is full, which costs time but changes no result.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from linefold.llm.arrays import IS_SPACE

#: Pieces remembered by a worker.
REMEMBERED = 1_200_000

#: Characters of the longest words whose counts are shared by all pieces that hold them.
SHARED_WORD = 32

#: White space as the tokenizer's split pattern sees it.
SPACE = "".join(map(chr, (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                          0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Split off as one unit by the tokenizer, but only when complete.
CONTRACTIONS = {"'re", "'ve", "'ll"}
#: A line feed, a Latin word and punctuation without apostrophes: the tokenizer's units.
WORD = re.compile("(\\n(?! )|)( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([!-&(-/:-@\\[-`{-~]*)")

#: How byte-level tokenizers split a text into units.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space of this length is more than the split pattern's fast matcher can hold.
LONG_SPACE = re.compile(r"\s{10000}")

#: The character that stands for each byte in a byte-level vocabulary: printable ones
#: for themselves, the others for the next free characters from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
SYMBOLS = {byte: chr(byte) for byte in PRINTABLE} | {
    byte: chr(0x100 + i) for i, byte in enumerate(sorted({*range(0x100)} - PRINTABLE))}
BYTES = {symbol: byte for byte, symbol in SYMBOLS.items()}


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content, which tasks receive instead of a path.

    ``path`` defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def cut_points_are_plain(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, whether it may be cut before every blank and line feed.

    That holds unless two white-space characters meet.  Texts with NUL or with
    white space outside ASCII are taken not to.
    """
    space = np.zeros(len(data) + 2, dtype=bool)
    space[:-2] = IS_SPACE[data]
    odd = space[:-2] & space[1:-1]
    odd |= (data == 0) | ((data >= 0xE1) & (data <= 0xE3))
    odd[:-1] |= (data[:-1] == 0xC2) & ((data[1:] == 0x85) | (data[1:] == 0xA0))
    sums = np.append(0, np.cumsum(odd))
    plain = sums[offsets[1:]] == sums[offsets[:-1]]
    return plain


def pieces(text: str, plain: bool) -> list[str]:
    """Parts of a text that are tokenized alike alone and in place."""
    if not text:
        return []
    if plain:
        found = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        return found if found[0] else found[1:]
    return PIECE.findall(text)


class Memory:
    """What ``learn`` says of each piece, looked up in a table of bounded size."""

    def __init__(self, learn: Callable[[list[str]], list[bytes]]):
        self.learn, self.known = learn, {}

    def of(self, found: list[str]) -> list[bytes]:
        known = self.known
        new = [x for x in set(found) if x not in known]
        if new:
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = list(set(found))
            known.update(zip(new, self.learn(new)))
        return list(map(known.__getitem__, found))


class Encoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit numbers.

    Most texts go to the faster of two libraries with the same vocabulary;
    texts with special strings or very long white space go to the other.
    """

    def __init__(self, content: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        ranks = {bytes(map(BYTES.__getitem__, token)): i for token, i in
                 self.tokenizer.get_vocab(with_added_tokens=False).items()
                 if token not in self.special}
        merges = json.loads(content)["model"]["merges"]
        merged = ["".join(x.split(" ") if isinstance(x, str) else x) for x in merges]
        if [self.tokenizer.token_to_id(x) for x in merged] != list(range(256, 256 + len(merged))):
            raise ValueError("the tokenizer's ids must follow the order of its merges")
        self.fast = tiktoken.Encoding("fast", pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens={})

    def ids(self, text: str) -> bytes:
        if any(x in text for x in self.special) or (
                len(text) >= 10_000 and LONG_SPACE.search(text)):
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            found = self.fast.encode_ordinary(text)
        return array("I", found).tobytes()


class PrefixCounter:
    """Token counts of every prefix of a piece, by dynamic programming.

    The last token of a prefix is the one that stays apart from the last token
    of what precedes it; there is exactly one.  So a prefix needs one more
    token than the shorter prefix that its last token follows.  Words that
    begin alike share that work if they come one after the other.
    """

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.model, self.split = self.tokenizer.model, self.tokenizer.pre_tokenizer
        self.vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.longest = max(map(len, self.vocabulary))
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.apart: dict[tuple[str, str], bool] = {}
        self.units: dict[str, list[int]] = {}
        #: The last word, and the count and last token of each of its prefixes.
        self.latest: tuple[str, list[int], list[str]] = "", [0], [""]

    def stay_apart(self, left: str, right: str) -> bool:
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) > REMEMBERED // 4:
                self.apart.clear()
            found = [x.value for x in self.model.tokenize(left + right)]
            known = self.apart[left, right] = found == ([left, right] if left else [right])
        return known

    def unit(self, symbols: str) -> list[int]:
        """Counts after each byte of a string that the tokenizer never splits beforehand."""
        known = self.units.get(symbols)
        if known is not None:
            return known
        before, counts, last = self.latest
        same = 1
        for one, other in zip(symbols, before):
            if one != other:
                break
            same += 1
        counts, last = counts[:same], last[:same]
        for end in range(same, len(symbols) + 1):
            for start in range(max(0, end - self.longest), end):
                token = symbols[start:end]
                if token in self.vocabulary and self.stay_apart(last[start], token):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        if len(symbols) <= SHARED_WORD:
            if len(self.units) > REMEMBERED // 8:
                self.units.clear()
            self.units[symbols] = counts
            self.latest = symbols, counts, last
        return counts

    def parts(self, text: str) -> list[tuple[str, str]]:
        """The units of a piece: in the vocabulary's symbols, and as they stand in the text."""
        word = WORD.fullmatch(text)
        if word:
            return [(x.encode().decode("latin-1").translate(SYMBOLS), x)
                    for x in word.groups() if x]
        return [(symbols, text[start:end])
                for symbols, (start, end) in self.split.pre_tokenize_str(text)]

    def piece(self, text: str) -> bytes:
        """Counts after each character of a piece, as 32-bit numbers."""
        if any(x in text for x in self.special):
            return self._with_special(text)
        out: list[int] = []
        before = 0
        for symbols, part in self.parts(text):
            counts = self.unit(symbols)
            if len(symbols) == len(part):
                own = counts[1:]
            else:
                at, own = 0, []
                for character in part:
                    at += 1 if character < "\x80" else 2 if character < "\u0800" else len(
                        character.encode())
                    own.append(counts[at])
            if part in CONTRACTIONS:
                own = [1, 2, own[2]]
            out += [before + x for x in own]
            before += counts[-1]
        blank = len(text) - len(text.lstrip(SPACE))
        if blank > 1:  # a text that ends within white space has it in one unit
            (symbols, _), *_ = self.split.pre_tokenize_str(text[:blank])
            counts, at = self.unit(symbols), 0
            for i, character in enumerate(text[:blank]):
                at += len(character.encode())
                out[i] = counts[at]
        return array("i", out).tobytes()

    def _with_special(self, text: str) -> bytes:
        """A special string counts once it is complete; until then it's ordinary text."""
        found = re.search("|".join(map(re.escape, self.special)), text)
        head, end = text[:found.start()], found.end()
        out = list(np.frombuffer(self.piece(head), dtype=np.int32)) if head else []
        size = lambda x: len(self.tokenizer.encode(x, add_special_tokens=False).ids)
        out += [size(text[:i]) for i in range(found.start() + 1, end + 1)]
        if end < len(text):
            out += list(out[-1] + np.frombuffer(self.piece(text[end:]), dtype=np.int32))
        return np.array(out, dtype=np.int32).tobytes()


_BY_FILE: dict[tuple[str, int], Encoder | Memory] = {}


def _remembered(kind: str, content: str, make: Callable[[str], Encoder | Memory]):
    key = kind, hash(content)
    if key not in _BY_FILE:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _BY_FILE[key] = make(content)
    return _BY_FILE[key]


def encoder(content: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return _remembered("ids", content, Encoder)


def prefix_counts(content: str) -> Memory:
    """Pieces to the token counts of all their prefixes."""

    def make(content: str) -> Memory:
        counter = PrefixCounter(content)

        def learn(new: list[str]) -> list[bytes]:
            new.sort()  # neighbours begin alike
            return list(map(counter.piece, new))

        return Memory(learn)

    return _remembered("counts", content, make)


def texts_of(column: pa.Array) -> list[str]:
    return [x or "" for x in column.to_pylist()]
