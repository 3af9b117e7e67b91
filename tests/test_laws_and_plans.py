"""Algebraic laws of the merge operators, and the shape of their plans."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linefold.operators.pairs import collect_members, merge_pairs, split_pairs
from linefold.operators.sets import dedup_against, merge_distinct, union_all
from linefold.plans import feeds, quality

# Short strings over a small alphabet, with commas, spaces, CR, TAB, NUL and
# non-ASCII letters, so that collisions and odd bytes are common.
LINE = st.text(alphabet="ab,A ;\t\r\x00\u00e9~", max_size=6)
LINES = st.lists(LINE, max_size=25)


def frame(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@settings(max_examples=15, deadline=None)
@given(a=LINES, b=LINES, c=LINES)
def test_merge_is_commutative_associative_idempotent(spark, a, b, c):
    A, B, C = frame(spark, a), frame(spark, b), frame(spark, c)
    ab = rows(merge_distinct(A, B))
    assert ab == rows(merge_distinct(B, A))
    assert rows(merge_distinct(merge_distinct(A, B), C)) == rows(merge_distinct(A, merge_distinct(B, C)))
    assert rows(merge_distinct(A, A, B)) == ab
    assert ab == sorted({(x,) for x in a + b}, key=repr)


@settings(max_examples=10, deadline=None)
@given(a=LINES)
def test_merge_ignores_partitioning(spark, a):
    A = frame(spark, a)
    assert rows(merge_distinct(A)) == rows(merge_distinct(A.repartition(7))) == rows(
        merge_distinct(A.coalesce(1)))


@settings(max_examples=10, deadline=None)
@given(batch=LINES, known=LINES)
def test_known_plus_new_covers_batch(spark, batch, known):
    B, K = frame(spark, batch), frame(spark, known)
    new = {r[0] for r in dedup_against(B, K).collect()}
    assert new == set(batch) - set(known)
    assert set(batch) <= new | set(known)


def test_split_and_collect_edge_rows(spark):
    df = frame(spark, ["240,ABC", "240,", "240", ",X", "240,a,b", " 240 , ABC\r", "240,ABC"])
    got = rows(split_pairs(df))
    assert got == sorted([("240", "ABC"), ("240", ""), ("240", None), ("", "X"), ("240", "a,b"),
                          (" 240 ", " ABC\r"), ("240", "ABC")], key=repr)
    members = {r.group_id: r.members for r in collect_members(split_pairs(df)).collect()}
    assert members["240"] == ["", "ABC", "a,b"]
    assert members[" 240 "] == [" ABC\r"]
    only_null = collect_members(split_pairs(frame(spark, ["777"]))).collect()
    assert only_null[0].members == []
    assert rows(merge_pairs(split_pairs(df))) == sorted(set(got), key=repr)


def test_union_all_keeps_repeats(spark):
    a, b = frame(spark, ["x", "x"]), frame(spark, ["x", "y"])
    assert sorted(r.line for r in union_all(a, b).collect()) == ["x", "x", "x", "y"]


def test_merge_plan_has_one_shuffle_and_no_python(spark):
    a = frame(spark, [f"{i % 50},T{i}" for i in range(500)])
    b = frame(spark, [f"{i % 70},T{i}" for i in range(500)])
    merged = merge_distinct(a, b)
    merged.collect()
    plan = merged._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = feeds.merged_feed_pairs(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file_id:bigint,line:string>" in plan or \
        "struct<file_id:bigint,line:string>" in plan
    assert "line_no" not in plan
    q = quality.normalized_pairs(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in q


def test_validation_cases(spark):
    from linefold.operators.validate import classify
    # Made-up lines covering each validation outcome.
    cases = {
        "240,ABC": ("valid", "240", "ABC"),
        "240 ,ABC": ("valid", "240", "ABC"),
        "240,ABC ": ("valid", "240", "ABC"),
        "\ufeff 240 ,  abc.b\t\r": ("valid", "240", "ABC.B"),
        "240;ABC": ("malformed", None, None),
        "240,ABCDEF": ("malformed", None, None),
        "240,\uff21\uff22\uff23": ("malformed", None, None),
        "240,ABC,w=1": ("malformed", None, None),
        "240,ABC\u2028": ("malformed", None, None),
        "240\u00a0,ABC": ("malformed", None, None),
        "\ufeff\ufeff240,ABC": ("malformed", None, None),
        "index,ticker": ("malformed", None, None),
        " \t\r": ("blank", None, None),
        "\ufeff": ("blank", None, None),
        "": ("blank", None, None),
        "999,ABC": ("unknown_index", "999", "ABC"),
    }
    lines = spark.createDataFrame([(k,) for k in cases], "line string")
    indexes = spark.createDataFrame([("240",), ("136",)], "index_code string")
    got = {r.line: (r.status, r.index_code, r.ticker) for r in classify(lines, indexes).collect()}
    assert got == cases
