"""Token ids and prefix counts against the tokenizer, on random made-up texts."""

import json
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from linefold.llm import tokens

PARTS = ["a", "the", "ing", "é", "ß", "漢字", "😀", "12", " ", "  ", "\n", "\t", " ", "!", "...",
         "'s", "'re", "'", "don't", "-", "_", "<|endoftext|>"]


@pytest.fixture(scope="module")
def content():
    return tokens.tokenizer_json()


@pytest.fixture(scope="module")
def tokenizer(content):
    return Tokenizer.from_str(content)


def made_up_texts(n: int) -> list[str]:
    rng = random.Random(11)
    return ["", *("".join(rng.choices(PARTS, k=rng.randint(1, 12))) for _ in range(n))]


def ids_of(tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_are_those_of_the_tokenizer(content, tokenizer):
    encoder = tokens.encoder(content)
    for text in [*made_up_texts(500), " " * 30_000 + "a", "x" * 30_000, "\n" * 9_999]:
        assert np.frombuffer(encoder.ids(text), np.uint32).tolist() == ids_of(tokenizer, text)


def test_every_prefix_has_the_tokenizers_count(content, tokenizer):
    memory = tokens.prefix_counts(content)
    texts = made_up_texts(500)
    memory.of([piece for text in texts for piece in tokens.pieces(text, False)])
    for text in texts:
        counts, before = [], 0
        for piece in memory.of(tokens.pieces(text, False)):
            counts += (np.frombuffer(piece, np.int32) + before).tolist()
            before = counts[-1]
        assert counts == [len(ids_of(tokenizer, text[:i])) for i in range(1, len(text) + 1)]


def test_vocabularies_out_of_merge_order_are_refused(content):
    changed = json.loads(content)
    changed["model"]["merges"][:2] = reversed(changed["model"]["merges"][:2])
    with pytest.raises(ValueError, match="order of its merges"):
        tokens.Encoder(json.dumps(changed))
