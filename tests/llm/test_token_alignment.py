"""Aligned tokens against the two tokenizers' own output, token by token."""

import hashlib
import os
from collections import Counter

import pytest

from linefold.llm import token_alignment

#: Texts made up for this test: special strings, odd spaces, other scripts and copies.
TEXTS = [None, "", " ", "the cat sat on the mat", "the cat sat on the mat", "the mat", "a  b\n\n c\t",
         "<|endoftext|> and </s><s>", "déjà vu – naïve", "日本語のテキスト", "▁ low line", "<0x41>A",
         "word " * 3000, " " * 12000 + "x", "x" * 3000, "\x00nul", "🙂🙂 ok", "the cat sat on the mat"]


def plain_alignment(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbols = {chr(x): x for x in printable}
    symbols |= {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in printable)}
    links, groups = [], []
    for text in texts:
        links.append([])
        groups.append([])
        a = [(i, bytes(symbols[c] for c in first.id_to_token(i)))
             for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
              else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(x for _, x in side) != whole for side in (a, b)):
            groups[-1] = None
            continue
        while a:
            left, right = [a.pop(0)], [b.pop(0)]
            while (sizes := [sum(len(x) for _, x in side) for side in (left, right)])[0] != sizes[1]:
                side, rest = (left, a) if sizes[0] < sizes[1] else (right, b)
                side.append(rest.pop(0))
            links[-1].append((left[-1][0], right[-1][0]))
            groups[-1].append(([i for i, _ in left], [i for i, _ in right]))
    count = Counter(x for found in links for x in found)
    highest = Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    for found, of in zip(links, groups):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in of or [])
        yield (sum(len(a) for a, _ in of or []), sum(len(b) for _, b in of or []), len(of or []), len(found),
               sum(count[x] == highest[x[1]] for x in found), sum(count[x] for x in found),
               hashlib.sha256(written.encode()).hexdigest() if of else "")


@pytest.mark.parametrize("share", [0.001, 0.1, 1.0])
def test_alignment_equals_a_plain_version(spark, share, monkeypatch):
    monkeypatch.setattr(token_alignment, "COMMON_SHARE", share)
    docs = spark.createDataFrame([(i, x, 9) for i, x in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(docs).collect()}
    assert got == dict(enumerate(plain_alignment(TEXTS)))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(docs).count() == 0
