"""Every stage of the corpus pipeline on a table with planted rows, and the pipeline as a whole."""

import corpus_pipeline as pipeline
from pyspark.sql import functions as F


def planted(spark, data_dir):
    """The given documents, three near copies of one of them, texts without letters, and a repeated row."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    seed = docs.where("lang = 'en' and length(text) between 900 and 3000").orderBy("doc_id").first()
    made_up = [(100_000 + i, f"{seed.text} tail {i}" if i < 3 else t, None, None, None) for i, t in enumerate([0, 0, 0, None, "", "12 34"])]
    made_up += [made_up[2]]
    return docs, seed.doc_id, docs.unionAll(spark.createDataFrame(made_up, docs.schema)).withColumn("score", F.lit(1))


def test_stages_keep_and_drop_the_planted_rows(spark, sf001):
    docs, original, rows = planted(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    known = pipeline.keep_identified(spark, rows, sf001)
    assert known.columns == rows.columns
    ids = {r.doc_id for r in known.select("doc_id").collect()}
    assert {100_000, 100_001, 100_002} <= ids and not {100_003, 100_004, 100_005} & ids and len(ids) > 0.95 * docs.count()
    mild = pipeline.drop_toxic(spark, rows, sf001).join(labels, "doc_id")
    clean, toxic = (labels.join(docs, "doc_id").where(f"toxic = {t}").count() for t in (0, 1))
    assert mild.where("toxic = 0").count() > 0.95 * clean and mild.where("toxic = 1").count() < 0.2 * toxic
    single = {r.doc_id for r in pipeline.drop_near_copies(spark, rows, sf001).select("doc_id").collect()}
    assert not single & {100_000, 100_001, 100_002} and {100_003, 100_004, 100_005} <= single
    assert original in single or original > min(single)


def test_pipeline_packs_every_kept_document_without_gaps(spark, sf001):
    rows = pipeline.run(spark, sf001).collect()
    places, lengths = {}, {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        lengths.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for own in places.values():
        own.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and own[0][0] == 0 and sum(own[-1]) <= 1024
    for own in lengths.values():
        own.sort()
        assert [p for p, _, _ in own] == list(range(len(own))) and all(s + n == t for (_, s, n), (_, t, _) in zip(own, own[1:]))
    least = -(-sum(r.length for r in rows) // 1024)
    assert len(places) <= 1.02 * least + 1
