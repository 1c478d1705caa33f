"""Line de-duplication against a plain version, and the index after documents come and go."""

import re

import numpy as np

from quarry.llm.repeated_lines import (
    CuckooFilter, add_documents, drop_repeated_lines, index_lines, remove_documents,
)

SCHEMA = "doc_id long, text string, docs string, a int"
A, B, C = "A line that many texts share", "  Žluťoučký kůň úpěl ódy  ", "twenty code points.."


def plain(docs: dict[int, str | None], least: int = 3) -> dict[int, tuple[int, int, str]]:
    def key(line):
        bare = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line)
        return re.sub("[A-Z]", lambda m: m.group().lower(), bare)

    holders: dict[str, set] = {}
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    out = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < least or i == max(holders[key(x)])]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def made_up_texts() -> dict[int, str | None]:
    rng = np.random.default_rng(5)
    pool = [A, A.upper(), f"\t{A}\r", B, B.strip().replace("Ž", "ž"), C, C[:-1], "", "short", "x" * 3000] + [
        f"a line with the number {k} in it" for k in range(30)]
    docs: dict[int, str | None] = {i: "\n".join(rng.choice(pool, rng.integers(1, 12))) for i in range(80)}
    return docs | {80: None, 81: "", 82: "\n\n", 83: "\n".join([A] * 500), 84: f"{A}\x1c", -5: A + "\n" + C}


def rows(docs):
    return [(i, t, "clash", None) for i, t in docs.items()]


def result(spark, docs, index):
    out = drop_repeated_lines(spark.createDataFrame(rows(docs), SCHEMA).repartition(4), index).collect()
    assert len(out) == len(docs)
    return {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in out}


def test_cuckoo_filter_holds_all_and_forgets_the_deleted():
    hashes = np.random.default_rng(2).integers(-2 ** 63, 2 ** 63 - 1, 6000)
    one = CuckooFilter(3000)
    one.insert(hashes[:3000])
    assert one.may_hold(hashes[:3000]).all() and one.may_hold(hashes[3000:]).mean() < 0.01
    before = sorted(one.table.tolist())
    one.insert(hashes[3000:3200])
    one.delete(hashes[3000:3200])
    assert one.may_hold(hashes[:3000]).all() and sorted(one.table.tolist()) == before
    one.delete(hashes[:3000])
    assert not one.table.any() and not one.overflow
    tiny = CuckooFilter(1)
    tiny.insert(hashes[:50])
    assert tiny.may_hold(hashes[:50]).all() and tiny.overflow
    tiny.delete(hashes[:50])
    assert not tiny.table.any() and not tiny.overflow


def test_lines_against_plain_version(spark):
    docs = made_up_texts()
    frame = spark.createDataFrame(rows(docs), SCHEMA)
    assert result(spark, docs, index_lines(frame, shard_keys=7)) == plain(docs)


def test_documents_come_and_go(spark):
    docs = made_up_texts()
    first = {i: t for i, t in docs.items() if i % 3}
    later = {i: t for i, t in docs.items() if not i % 3}
    index = index_lines(spark.createDataFrame(rows(first), SCHEMA), shard_keys=7)
    grown = add_documents(index, spark.createDataFrame(rows(later), SCHEMA))
    assert result(spark, docs, grown) == plain(docs)
    back = remove_documents(grown, spark.createDataFrame([(i,) for i in later], "doc_id long"))
    assert result(spark, first, back) == plain(first)
    tables = [sorted((r.shard, sum(np.frombuffer(r["table"], np.uint16) > 0) + len(r.overflow)) for r in x.filters.collect())
              for x in (index, back)]
    assert tables[0] == tables[1]


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    same = [(7, A, "", 1)] * 4 + [(None, A, "", 1)] * 2 + [(8, A, "", 1)]
    frame = spark.createDataFrame(same, SCHEMA)
    assert {r.n_dropped for r in drop_repeated_lines(frame, index_lines(frame)).collect()} == {0}
    frame = spark.createDataFrame(same + [(9, A, "", 1)], SCHEMA)
    out = drop_repeated_lines(frame, index_lines(frame)).collect()
    assert sorted((r.doc_id or 0, r.n_dropped) for r in out) == [(0, 0)] * 2 + [(7, 1)] * 4 + [(8, 1), (9, 0)]
    empty = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_lines(empty, index_lines(empty)).collect() == []
