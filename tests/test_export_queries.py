import datetime as dt
import glob
import os

import pytest
from linefold.plans import feeds
from tests.oracle import duck_rows, spark_rows


def test_csv_file_bytes(spark, workdir):
    df = spark.createDataFrame(
        [("240", "ABC"), ("240", ""), ("240", None), (" 1 ", " x "), ("a", 'q"t'),
         ("b", "c,d"), ("c", "x\ry"), ("d", "x\ny")], "group_id string, member string")
    out = os.path.join(workdir, "csv")
    from linefold.sinks.csv import read_csv, write_csv
    write_csv(df, out, sort_by=["group_id", "member"])
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1
    data = open(parts[0], "rb").read()
    assert data == (b' 1 , x \r\n240,\r\n240,""\r\n240,ABC\r\na,"q""t"\r\nb,"c,d"\r\n'
                    b'c,"x\ry"\r\nd,"x\ny"\r\n')
    back = read_csv(spark, out, "group_id string, member string").collect()
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(map(tuple, back), key=repr)
