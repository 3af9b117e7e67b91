"""Text operators on small made-up texts, against plain Python versions of the same rules."""

import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from linefold.llm import (decontamination, language_mixture, line_chunks, near_dedup, packing,
                          page_text, phrase_dedup, quality_rules, suffix_dedup, token_counts)

SCHEMA = "doc_id long, text string, lang string, rank int, row_key string, words string"


def made_up_texts() -> list[tuple]:
    """Texts made up for these tests: copies, edits, nulls, blanks, repeats and one long text."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice(["th", "er", "on", "é", "ing", "Ka"]) for _ in range(3))
    base = [[word() for _ in range(60)] for _ in range(6)]
    texts = [None, "", " \n\t", "one", "a b c d", "a" * 900, "ab " * 400]
    for words in base:
        texts += [" ".join(words)] * 2
        texts.append(" ".join(words[:30] + [word()] + words[31:]))
        texts.append("\n".join(" ".join(words[i:i + 6]) for i in range(0, 60, 6)))
    texts.append(" ".join(w for words in base * 3 for w in words))
    rows = [(i, x, "en" if i % 2 else None, 1, "x", "y") for i, x in enumerate(texts)]
    return [*rows, rows[9], (None, texts[8], "en", 1, "x", "y")]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_phrases_of_earlier_documents_go(docs, rows):
    first = {}
    order = lambda doc_id: 2**63 if doc_id is None else doc_id
    for doc_id, text, *_ in rows:
        words = words_of(text)
        for i in range(len(words) - 12):
            key = tuple(words[i:i + 13])
            first[key] = min(first.get(key, 2**63), order(doc_id))
    want = Counter()
    for doc_id, text, *_ in rows:
        words = words_of(text)
        gone = {j for i in range(len(words) - 12) if first[tuple(words[i:i + 13])] < order(doc_id)
                for j in range(i, i + 13)}
        want[doc_id, len(words), len(gone),
             " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    assert Counter(map(tuple, phrase_dedup.remove_known_phrases(docs).collect())) == want


def test_repeated_strings_go(docs, rows):
    texts = [(x[0], (x[1] or "").encode()) for x in rows]
    seen = Counter(t[i:i + 200] for _, t in texts for i in range(len(t) - 199))
    want = Counter()
    for doc_id, text in texts:
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        want[doc_id, int(gone.sum()), bytes(b for b, x in zip(text, gone) if not x)] += 1
    got = suffix_dedup.remove_repeated_strings(docs).collect()
    assert Counter((r.doc_id, r.n_removed, bytes(r.kept)) for r in got) == want


def test_near_duplicates_share_a_component(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = words_of((text or "").replace("K", "k"))
        if doc_id is not None:
            sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {x: x for x in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = near_dedup.near_duplicates(docs).where("doc_id IS NOT NULL").distinct().collect()
    assert {r.doc_id: r.component_id for r in got} == component
    assert {r.doc_id: r.n_shingles for r in got} == {k: len(v) for k, v in sets.items()}


@pytest.mark.parametrize("percent", [80, 85])
def test_families_of_many_blocks_keep_every_link(spark, monkeypatch, percent):
    """Made-up texts: many edits of a few that share passages, so that bands hold several groups."""
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 8)
    rng = random.Random(percent)
    word = lambda: f"w{rng.randrange(10**6)}"
    base = [word() for _ in range(120)]
    texts = []
    for share in (0, 18, 22, 60):
        hub = base[share:] + [word() for _ in range(share)]
        for _ in range(40):
            text = list(hub)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = word()
            texts.append(" ".join(text))
    rng.shuffle(texts)
    sets = [{tuple(x[i:i + 5]) for i in range(len(x) - 4)} for x in map(str.split, texts)]
    component = list(range(len(sets)))
    pairs = [(a, b) for a in range(len(sets)) for b in range(a)
             if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in range(9):
        for a, b in pairs:
            component[a] = component[b] = min(component[a], component[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_dedup.near_duplicates(docs, percent).collect()
    assert [x[1] for x in sorted((r.doc_id, r.component_id) for r in got)] == component
    assert 1 < len(set(component)) < 120


def test_packed_pieces_cover_every_token_once(docs, rows):
    pieces = packing.pack_documents(docs.where("doc_id <> 9"), keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in rows}
    for p in pieces:
        assert p.ids == ids[p.doc_id][p.start:p.start + p.length]
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, 1024).collect()}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append((p.start, p.length))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc_id, found in by_doc.items():
        at = 0
        for start, length in sorted(found):
            assert start == at
            at += length
        assert at == counts[doc_id] + 1
    for found in by_sequence.values():
        assert sum(n for _, n in found) <= 1024
        assert sorted(a for a, _ in found) == [sum(n for b, n in found if b < a)
                                               for a in sorted(a for a, _ in found)]


def test_prefix_counts_are_those_of_the_tokenizer(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = token_counts.count_tokens(docs.where("doc_id < 9"), 50, keep_table=True).collect()
    for row, text in ((r, t) for r in found for i, t, *_ in made_up_texts() if i == r.doc_id):
        for end in range(0, len(text or ""), 17):
            want = len(tokenizer.encode(text[:end + 1], add_special_tokens=False).ids)
            assert row.prefix_tokens[end] == want


def test_repeated_line_groups_keep_their_first_copy(spark):
    block = "\n".join(f"line {i} of a passage made up for this test" for i in range(40))
    texts = spark.createDataFrame([(1, block), (2, "new\n" + block), (3, None), (4, "x\nx")],
                                  "doc_id long, text string")
    got = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(texts).collect()}
    assert got[1].text == block and got[3].text is None and got[4].text == "x\nx"
    assert got[2].n_removed_lines > 30 and got[2].text.startswith("new")


def test_short_line_groups_go_from_different_surroundings(spark):
    rng = random.Random(5)
    texts = ["a\nb\nc", "x\nb\nc\ny", "k\nk\nk", "b\n \nc\nz", "a\n\nx\n\na", "k\nk\nk\nk\nq"]
    texts += ["\n".join(rng.choice(["", *"defghijklm"]) for _ in range(rng.randrange(12)))
              for _ in range(60)]
    first, want = {}, {}
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        filled = [i for i, x in enumerate(lines) if x.strip()]
        gone = set()
        for start, end in zip(filled, filled[1:]):
            found = first.setdefault((lines[start], lines[end]), (doc_id, start, end))
            if found[0] < doc_id or found[2] < start:
                gone |= set(range(start, end + 1))
        want[doc_id] = "\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone)
    assert want[1] == ("x\ny", 2) and want[2] == ("k\nk\nk", 0) and want[3] == ("z", 3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = line_chunks.remove_repeated_chunks(docs).collect()
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in got} == want


def test_benchmark_passages_are_found(spark, docs):
    items = spark.createDataFrame([(1, "a B, c-d"), (2, None), (3, "never seen words")],
                                  "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_leaks(docs, items).collect()}
    assert [k for k, r in got.items() if r.contaminated] == [4]
    assert got[4].n_hit == 4 and got[4].item_ids == ["1"] and got[0].n_words == 0


@pytest.mark.parametrize("sent", [0, 1 << 20])
def test_leaks_equal_a_plain_version(spark, docs, rows, sent):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                                    re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    long = [x[1] for x in rows if x[1] and x[1].count(" ") == 59]
    items = [(1, long[0]), (2, " ".join(long[3].split(" ")[20:33])), (3, None), (4, "B c"), (5, "!"),
             (2, " ".join(long[3].split(" ")[20:33])), (6, "ab " * 11), (7, long[0][:60]), (8, "no such words")]
    want = {}
    for doc_id, text, *_ in rows:
        found, hit, ids = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(10, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
            at = [i for i in range(len(found) - size + 1) if tuple(found[i:i + size]) in windows]
            hit |= {j for i in at for j in range(i, i + size)}
            ids |= {str(item_id)} if at else set()
        want[doc_id] = len(found), len(hit), sorted(ids), bool(hit)
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"), sent)
    got = found.collect()
    assert len(got) == len(rows) and {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in got} == want
    assert sum(x[3] for x in want.values()) > 5


def test_no_documents_and_no_items(spark, docs):
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_leaks(docs, items).where("contaminated OR n_hit > 0").count() == 0
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0


def main_text(page):
    return " ".join(page_text.PageReader(page).main()[0])


@pytest.mark.parametrize("page, text", [
    ("<html><head><title>T</title></head><body><nav>menu</nav><div class='cookie-notice'>ok</div>"
     "<article><h1>Head</h1><p>One &amp; <b>t</b>wo<br>three<p>four</p><form>mail</form>"
     "<script>var t='</p>'</script></article><div id=comments>me too</div><footer>f</footer>",
     "Head One & two three four"),
    ("<p>plain <i>x</i>", "plain x"),
    ("<article><p>One<p class=promo>Ad<p>Real text<p>More</article>", "One Real text More"),
    ("<ul><li>a<li class='ad box'>b<li>c<ul><li>d</ul>e</ul>", "a c d e"),
    ("<table><tr><td>a<td class=ads>b<td>c<tr><td>d</div></table>e", "a c d e"),
    ("<article><section class='social-history'>How people met</section></article>", "How people met"),
    ("<head><title>T</title><meta x><p>1 < 2 &lt; 3<!-- > --> <img alt='>'>4", "1 < 2 < 3 4"),
    ("a<!-- no end", "a"), ("a<p title='no end", "a"), ("a<script>no end", "a"), ("a</b></p>b", "a b")])
def test_main_text_leaves_furniture_out(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ['<a href="', "<a ", "<p>x", "<div>x", "<!--", "<b>x</i>", "<td>x</div>", "='", "<", "&",
                                  "<a class=", "<script>", "<li><ul>"])
def test_time_to_read_a_page_is_in_proportion_to_its_length(part):
    started = time.process_time()
    main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - started < 20


def test_notices_of_a_site_go_from_pages_without_article(spark):
    notice = "<div><p>Our offices move in May.</p></div>"  # made up, like the stories
    pages = [(i, f"http://{'a' if i < 6 else 'b'}.example/{i}", f"<body><div><p>Story {i}</p>{notice}<p>End</p></div>")
             for i in range(8)]
    pages += [(8, "http://a.example/8", None), (9, None, ""), (None, None, "<p>x"), (0, *pages[0][1:])]
    table = spark.createDataFrame([(*x, "t", 1) for x in pages],
                                  "page_id long, url string, html string, text string, row int")
    got = Counter((r.page_id, r.text) for r in page_text.extract_main_text(table).collect())
    assert got == Counter([*((i, f"Story {i} End") for i in (0, *range(6))), (8, ""), (9, ""), (None, "x"),
                           *((i, f"Story {i} Our offices move in May. End") for i in (6, 7))])
    assert page_text.extract_main_text(table.limit(0)).count() == 0


def test_templates_come_with_different_texts(spark):
    page = lambda text, more="": f"<body><article><div>{text}</div>{more}</article></body>"
    pages = [page("copied story")] * 12
    pages += [page(f"story {i}", "<div>join us</div>" if i < 5 else "") for i in range(88)]
    rows = [(i, f"http://a.example/{i}", x) for i, x in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_main_text(table).collect()}
    assert got == {i: "copied story" if i < 12 else f"story {i - 12}" for i in range(100)}


def test_languages_and_quality_of_odd_rows(spark, docs):
    found = language_mixture.identify_languages(docs, docs).collect()
    assert {r.lang_pred for r in found if r.doc_id in (0, 1, 2)} == {"und"}
    assert {r.lang_pred for r in found if r.doc_id in (7, 8)} == {"en"}
    judged = quality_rules.judge_quality(docs, docs.where("doc_id = 7")).collect()
    assert len(judged) == docs.count() and not any(r.kept for r in judged if r.doc_id in (0, 1, 2))


def test_a_few_telling_words_reject_a_long_text(spark):
    rng = random.Random(3)
    plain = lambda: [f"word{rng.randrange(500)}" for _ in range(400)]
    rows = []
    for i in range(200):  # made-up texts; "vilest" and "wretch" stand for abuse
        words = plain()
        if i % 5 == 0:
            words[100], words[300] = "Vilest", "wretch,"
        rows.append((i, " ".join(words)))
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = texts.where("doc_id < 150 AND doc_id % 5 > 0")
    judged = quality_rules.judge_quality(texts, trusted).collect()
    kept = {r.doc_id: r.kept for r in judged if r.doc_id >= 150}
    assert kept == {i: i % 5 > 0 for i in range(150, 200)}


def test_likeness_equals_a_plain_version(spark, docs, rows):
    """The mean log-ratio of distinct words, and the plain counts, with other thresholds for words."""
    words = lambda text: set(re.findall(r"[^\x00-\x2f:-@\[-`{-\x7f]+|[!-/:-@\[-`{-~]+", (text or "").lower()))
    trusted = {7, 8, 11, 15}
    corpus, mine = Counter(), Counter()
    for doc_id, text, *_ in rows:
        corpus.update(words(text))
        mine.update(words(text) if doc_id in trusted else ())
    share = sum(mine.values()) / sum(corpus.values())
    ratio = {x: np.log((mine[x] + 2) / (n * share + 2)) for x, n in corpus.items()}
    told = quality_rules.TELLING
    quality_rules.TELLING = -0.1
    got = quality_rules.judge_quality(docs, docs.where(f"doc_id IN {tuple(trusted)}")).collect()
    quality_rules.TELLING = told
    want = {}
    for doc_id, text, *_ in rows:
        likeness = sum(ratio[x] for x in words(text) if ratio[x] < -0.1) / max(1, len(words(text)))
        found = words_of(text)
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\v\f")]
        windows = Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
        repeated = {j for i in range(len(found) - 7) if windows[tuple(found[i:i + 8])] > 1 for j in range(i, i + 8)}
        want[doc_id] = (round(likeness, 5), len(found), sum(map(len, found)), len(lines) - len(set(lines)),
                        len(repeated))
    assert {r.doc_id: (round(r.likeness, 5), r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words)
            for r in got} == want and any(x[0] for x in want.values())


@pytest.mark.parametrize("operator", [
    phrase_dedup.remove_known_phrases, suffix_dedup.remove_repeated_strings,
    near_dedup.near_duplicates, packing.pack_documents, line_chunks.remove_repeated_chunks,
    lambda d: language_mixture.identify_languages(d, d), lambda d: quality_rules.judge_quality(d, d),
    lambda d: token_counts.count_tokens(d, 10)])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
