import glob
import gzip
import os

import pytest

from linefold.jobs.merge_files import merge_files
from linefold.sinks import commit
from linefold.sinks.commit import OutputExists
from linefold.sources.text import read_lines


def make(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, data in files.items():
        path = os.path.join(folder, name)
        if name.endswith(".gz"):
            with gzip.open(path, "wb") as fh:
                fh.write(data)
        else:
            with open(path, "wb") as fh:
                fh.write(data)
    return folder


def merged_bytes(out):
    parts = sorted(glob.glob(os.path.join(out, "part-*")))
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    return b"".join(open(p, "rb").read() for p in parts), len(parts)


CASES = {
    "duplicates": ({"A": b"7,KAX\n7,BOR\n7,KAX\n", "B": b"7,BOR\n10,KAX\n"},
                   b"10,KAX\t\n7,BOR\t\n7,KAX\t\n"),
    "mixed_endings": ({"A": b"x\ny\r\nz\rx"}, b"x\t\ny\t\nz\t\n"),
    "blank_case_space": ({"A": b"\n\nx\nx \nX\n x\n"}, b"\t\n x\t\nX\t\nx\t\nx \t\n"),
    "header_is_data": ({"A": b"idx,code\n7,KAX\n", "B": b"idx,code\n8,BOR\n"},
                       b"7,KAX\t\n8,BOR\t\nidx,code\t\n"),
    "bom_at_start_only": ({"A": b"\xef\xbb\xbfx\n\xef\xbb\xbfy\n", "B": b"x\ny\n"},
                          b"x\t\ny\t\n\xef\xbb\xbfy\t\n"),
    "invalid_utf8": ({"A": b"\xff\n\xfe\n\xff\n"}, b"\xfe\t\n\xff\t\n"),
    "byte_order": ({"A": b"\xf0\x9f\x98\x80\n\xef\xbd\x9e\nz\n\xc3\xa9\ne\xcc\x81\n"},
                   b"e\xcc\x81\t\nz\t\n\xc3\xa9\t\n\xef\xbd\x9e\t\n\xf0\x9f\x98\x80\t\n"),
    "sort_before_tab": ({"A": b"a\x01\na\n"}, b"a\t\na\x01\t\n"),
    "output_fed_back": ({"A": b"x\t\n", "B": b"x\n"}, b"x\t\nx\t\t\n"),
    "hidden_and_gzip": ({"A": b"b\n", ".hidden": b"zz\n", "_SUCCESS": b"", "C.gz": b"a\nb\n"},
                        b"a\t\nb\t\n"),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_merge_bytes(spark, workdir, case):
    files, want = CASES[case]
    src = make(os.path.join(workdir, "in"), files)
    out = os.path.join(workdir, "out")
    merge_files(spark, [src], out)
    data, parts = merged_bytes(out)
    assert parts == 1
    assert data == want


def test_result_independent_of_file_split(spark, workdir):
    lines = [f"{i % 37},T{i % 11}".encode() for i in range(500)]
    one = make(os.path.join(workdir, "one"), {"all": b"\n".join(lines) + b"\n"})
    many = make(os.path.join(workdir, "many"),
                {f"f{k}": b"\n".join(lines[k::7]) + b"\n" for k in range(7)})
    merge_files(spark, [one], os.path.join(workdir, "o1"))
    merge_files(spark, [many, one], os.path.join(workdir, "o2"))
    assert merged_bytes(os.path.join(workdir, "o1")) == merged_bytes(os.path.join(workdir, "o2"))


def test_shards_are_ordered(spark, workdir):
    lines = [f"{i},X{i % 13}".encode() for i in range(3000)]
    src = make(os.path.join(workdir, "in"), {"a": b"\n".join(lines) + b"\n"})
    out = os.path.join(workdir, "out")
    merge_files(spark, [src], out, shards=4, trailing_tab=False)
    data, parts = merged_bytes(out)
    assert parts == 4
    got = data.split(b"\n")[:-1]
    assert got == sorted(set(lines))


def test_empty_folder_gives_empty_file(spark, workdir):
    src = make(os.path.join(workdir, "in"), {"empty": b""})
    out = os.path.join(workdir, "out")
    merge_files(spark, [src], out)
    data, parts = merged_bytes(out)
    assert data == b"" and parts == 1


def test_missing_input_fails(spark, workdir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        merge_files(spark, [os.path.join(workdir, "nope")], os.path.join(workdir, "out"))


def test_completed_output_refused(spark, workdir):
    src = make(os.path.join(workdir, "in"), {"a": b"x\n"})
    out = os.path.join(workdir, "out")
    merge_files(spark, [src], out)
    before = merged_bytes(out)
    with pytest.raises(OutputExists):
        merge_files(spark, [src], out, resume=True)
    assert merged_bytes(out) == before


@pytest.mark.parametrize("moved", [0, 1, 2, 3])
def test_stopped_run_is_finished(spark, workdir, monkeypatch, moved):
    """A run that stops after some part files are in place ends as if it had never stopped."""
    src = make(os.path.join(workdir, "in"), {"a": b"\n".join(b"%d" % i for i in range(900))})
    clean, out = os.path.join(workdir, "clean"), os.path.join(workdir, "out")
    merge_files(spark, [src], clean, shards=3)

    move, write = commit.Files.move, commit.Files.write

    def stopped_move(files, source, target):
        if len(glob.glob(os.path.join(out, "part-*"))) == moved:
            raise KeyboardInterrupt
        move(files, source, target)

    def stopped_write(files, path, content=""):
        if path.endswith("_SUCCESS"):
            raise KeyboardInterrupt
        write(files, path, content)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(commit.Files, "move", stopped_move)
        patch.setattr(commit.Files, "write", stopped_write)
        merge_files(spark, [src], out, shards=3)
    assert len(glob.glob(os.path.join(out, "part-*"))) == moved
    assert not os.path.exists(os.path.join(out, "_SUCCESS"))
    with pytest.raises(OutputExists):
        merge_files(spark, [src], out, shards=3)
    merge_files(spark, [src], out, shards=3, resume=True)
    assert merged_bytes(out) == merged_bytes(clean)
    strip = lambda names: sorted(x for x in names if not x.startswith((".", "part-")))
    assert strip(os.listdir(out)) == strip(os.listdir(clean)) == ["_SUCCESS"]


def test_part_of_a_result_from_other_input_is_refused(spark, workdir):
    src = make(os.path.join(workdir, "in"), {"a": b"b\na\n"})
    out = os.path.join(workdir, "out")
    lines = spark.createDataFrame([("a",), ("b",)], "line string").repartition(2)
    next(commit.publish(spark, commit.stage(lines, out, "text", "older input"), out))
    before = sorted(os.listdir(out))
    with pytest.raises(OutputExists, match="other input"):
        merge_files(spark, [src], out, resume=True)
    assert sorted(os.listdir(out)) == before


def test_files_of_another_origin_are_refused(spark, workdir):
    src = make(os.path.join(workdir, "in"), {"a": b"x\n"})
    out = make(os.path.join(workdir, "out"), {"notes.txt": b"mine\n"})
    with pytest.raises(OutputExists, match="no stopped run"):
        merge_files(spark, [src], out, resume=True)
    assert os.listdir(out) == ["notes.txt"]


def test_committed_runs_leave_nothing_beside_the_output(spark, workdir):
    out = os.path.join(workdir, "out")
    assert commit.write_once(spark.range(3), out)
    assert not commit.write_once(spark.range(9), out)
    assert spark.read.parquet(out).count() == 3 and os.listdir(workdir) == ["out"]


def test_read_lines_counts_repeats(spark, workdir):
    src = make(os.path.join(workdir, "in"), {"a": b"x\r\nx\n\n", "b.gz": b"x\ry"})
    got = sorted(r.line for r in read_lines(spark, src).collect())
    assert got == ["", "x", "x", "x", "y"]


def test_plain_subfolder_beside_files(spark, workdir):
    """Lines in a plain subfolder beside data files are not merged."""
    src = make(os.path.join(workdir, "in"), {"a": b"x\n"})
    make(os.path.join(src, "nested"), {"b": b"y\n"})
    try:
        got = sorted(r.line for r in read_lines(spark, src).collect())
    except Exception as exc:
        # Some Spark versions refuse mixed folder layouts outright.
        assert "directory" in str(exc).lower()
        return
    assert got == ["x"]


def test_split_with_other_separator(spark):
    from linefold.operators.pairs import split_pairs
    df = spark.createDataFrame([("240|A|B",), ("240",), ("240||",)], "line string")
    got = sorted(map(tuple, split_pairs(df, sep="|").collect()), key=repr)
    assert got == sorted([("240", "A|B"), ("240", None), ("240", "|")], key=repr)


def test_dedup_against_null_keys(spark):
    from linefold.operators.sets import dedup_against
    a = spark.createDataFrame([("x",), ("y",), ("y",), (None,)], "line string")
    k = spark.createDataFrame([("y",), (None,)], "line string")
    assert sorted(map(tuple, dedup_against(a, k).collect()), key=repr) == \
        sorted([("x",), (None,)], key=repr)
    assert sorted(map(tuple, dedup_against(a, k, null_safe=True).collect())) == [("x",)]


def test_command_line_exit_codes(workdir):
    import subprocess
    import sys
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    src = make(os.path.join(workdir, "in"), {"a": b"b\na\nb\n"})
    out = os.path.join(workdir, "out")
    env = dict(os.environ, PYTHONPATH=repo)
    run = lambda *args: subprocess.run([sys.executable, "-m", "linefold.jobs.merge_files", *args],
                                       env=env, capture_output=True, timeout=300)
    assert run(out, src).returncode == 0
    data, parts = merged_bytes(out)
    assert data == b"a\t\nb\t\n" and parts == 1
    assert run(out, src).returncode == 1
    assert run(os.path.join(workdir, "out2"), os.path.join(workdir, "missing")).returncode == 1
