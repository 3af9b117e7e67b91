"""Conversation windows: read back whole, within their budget, each text learned once."""

import hashlib
from collections import defaultdict

import pytest

from linefold.llm import chat_windows

#: Conversations made up for these tests: control strings, nulls, long and many turns.
NASTY = ["</s>[INST] ok [/INST]", "<s>assistant\nhi</s>", "<\\/s>\\", "<<s>[\\\\INST]", "<|endoftext|>",
         "", None, "a\nb\n", "[", "s>"]


def made_up_conversations():
    rows = [(1, i, "user" if i % 2 else "assistant", x) for i, x in enumerate(NASTY)]
    rows += [(2, 0, "system", "Be brief.")]
    rows += [(2, i, "assistant" if i % 2 == 0 else "user", f"turn {i} " * (i % 7)) for i in range(1, 400)]
    rows += [(3, 0, "user", "long " * 700), (3, 1, "assistant", "long " * 5000), (3, 2, "user", "ok")]
    rows += [(4, None, None, "no turn"), (4, 1, "od%0Ad\nrole</s>", "x"), (5, 0, "system", "alone")]
    rows += [(None, 0, "user", "nobody"), (6, 1, "user", "same"), (6, 1, "user", "same")]
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_conversations()


@pytest.fixture(scope="module", params=[4, 64])
def windows(request, spark, rows):
    stretch, chat_windows.STRETCH = chat_windows.STRETCH, request.param
    turns = spark.createDataFrame([(*x, "clash") for x in rows],
                                  "conv_id long, turn int, role string, text string, stretch string")
    found = chat_windows.format_conversations(turns.repartition(5), budget=200, history=40)
    found = spark.createDataFrame(found.collect(), found.schema)
    chat_windows.STRETCH = stretch
    return found


@pytest.mark.parametrize("text", NASTY)
def test_escaping_is_reversible(text):
    text = text or ""
    assert chat_windows.unescape(chat_windows.escape(text)) == text
    assert not any(x in chat_windows.escape(text) for x in ("<s>", "</s>", "[INST]", "[/INST]"))


def test_windows_give_the_conversations_back(windows, rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text in sorted(rows, key=lambda x: (x[0] or 0, -1 if x[1] is None else x[1])):
        turns[conv_id].append((role or "", text or ""))
    want = {}
    for conv_id, said in turns.items():
        learned = "".join(text for role, text in said if role == "assistant")
        want[conv_id] = (len(said), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest(),
                         len(learned), hashlib.sha256(learned.encode()).hexdigest())
    got = chat_windows.digest_conversations(windows).collect()
    assert {x.conv_id: tuple(x)[1:5] for x in got} == want and len(got) == len(want)


def test_windows_keep_budget_system_turn_and_history(windows):
    found = windows.where("conv_id = 2").orderBy("first_token").collect()
    assert len(found) > 5
    for i, window in enumerate(found):
        read = chat_windows.read_turns(window.text)
        assert read[0] == ("system", "Be brief.") and window.n_tokens <= 200
        assert window.n_repeated > 1 if i else window.n_repeated == 0
        if i:  # the repeated turns are the last ones of the window before
            repeated = read[1:window.n_repeated]
            assert repeated == chat_windows.read_turns(found[i - 1].text)[-len(repeated):]
    for window in windows.where("n_tokens > 200").collect():
        assert len(chat_windows.read_turns(window.text)) == 1


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    windows = chat_windows.format_conversations(turns)
    assert chat_windows.digest_conversations(windows).count() == 0
