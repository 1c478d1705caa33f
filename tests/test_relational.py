import os
import tempfile

from pyspark.sql import functions as F

from quarry.operators import relational as rel
from quarry.sources.files import read_csv, read_delimited_text, read_manifest


def test_lookup_vocabulary_totals(spark):
    posts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z")], "id long, user_id string")
    groups = spark.createDataFrame([("a", 0), ("b", 3)], "user_id string, group_id int")
    got = {r.id: r.group_id for r in rel.lookup_with_default(posts, groups, "user_id", "group_id", 7).collect()}
    assert got == {1: 0, 2: 3, 3: 7}
    toks = spark.createDataFrame([("x",), ("y",), ("x",)], "token string")
    assert rel.keep_vocabulary(toks, spark.createDataFrame([("x",)], "token string")).count() == 2
    gc = spark.createDataFrame([(0, "t", 25), (1, "t", 75)], "g int, token string, n long")
    assert {r.total for r in rel.attach_totals(gc, "token", "n").collect()} == {100}


def test_grid_crosstab_and_keys(spark):
    df = spark.createDataFrame([("like", 0), ("like", 0), ("never", 1)], "grp string, sex int")
    ct = {(r.grp, r.sex): r for r in rel.crosstab(df, "grp", "sex", [0, 1]).collect()}
    assert len(ct) == 4 and ct[("like", 1)].n == 0 and ct[("like", 0)].share_row == 1.0
    assert abs(ct[("never", 1)].share_total - 1 / 3) < 1e-12
    exp = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    assert [r.k for r in rel.missing_keys(exp, spark.createDataFrame([(2,)], "k int"), ["k"]).orderBy("k").collect()] == [1, 3]
    u = rel.union_tagged({"train": spark.createDataFrame([(1,)], "id int"), "test": spark.createDataFrame([(1,)], "id int")})
    assert sorted(r.split for r in u.collect()) == ["test", "train"]


def test_histogram_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (20.0,), (25.0,)], "x double")
    h = {r.bin: r.n for r in rel.histogram(df, "x", [0, 10, 20]).collect()}
    assert h == {1: 2, 2: 1}
    bands = [r[0] for r in spark.createDataFrame([(87,), (88,), (300,)], "w int")
             .select(rel.threshold_bands(F.col("w"), [88], ["low", "normal"])).collect()]
    assert bands == ["low", "normal", "normal"]
    s = rel.holdout_split(spark.createDataFrame([(0.506,), (0.1,)], "d double"), "d", 0.506)
    assert sorted(r.split for r in s.collect()) == ["test", "train"]
    f = {(r.col, r.level): r.share for r in rel.frequency_table(spark.createDataFrame([(1,), (1,), (None,)], "a int"), ["a"]).collect()}
    assert abs(f[("a", "1")] - 2 / 3) < 1e-12 and abs(f[("a", None)] - 1 / 3) < 1e-12


def test_file_readers(spark):
    d = tempfile.mkdtemp(prefix="files-")
    with open(os.path.join(d, "book.txt"), "w", newline="") as fh:
        fh.write("one\r\ntwo\r\n\r\nthree\r\n\r\n")
    recs = [r.record for r in read_delimited_text(spark, os.path.join(d, "book.txt")).collect()]
    assert recs[:2] == ["one\r\ntwo", "three"]
    for name in ("a.jsonl", "b.jsonl"):
        with open(os.path.join(d, name), "w") as fh:
            fh.write(f"{name}-1\n{name}-2\n")
    man = spark.createDataFrame([("a.jsonl",), ("a.jsonl",)], "file_name string")
    lines = read_manifest(spark, man, root=d).collect()
    assert sorted(r.value for r in lines) == ["a.jsonl-1", "a.jsonl-2"]
    with open(os.path.join(d, "t.csv"), "w") as fh:
        fh.write("ID,v1,v2\n1,2.5,NA\n2,,x\n")
    rows = read_csv(spark, os.path.join(d, "t.csv")).orderBy("ID").collect()
    assert rows[0].v2 is None and rows[0].v1 == 2.5 and rows[1].v1 is None
