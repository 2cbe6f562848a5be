"""The chain from raw documents to packed sequences, on made-up documents."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def made_up_corpus():
    drawn = np.random.default_rng(3)

    def text(common, length=120):
        return [f"{common}{int(n)}" for n in drawn.integers(0, 2000, length)]

    docs, labels = [], []
    for i in range(900):
        junk = i % 5 == 0
        docs.append((i, " ".join(text("zz" if junk else "w")), f"src{i % 3}"))
        labels.append((i, int(not junk), 0))
    docs += [(1000 + i, docs[1][1], "src1") for i in range(50)]          # exact copies
    docs += [(2000 + i, docs[2][1].upper(), "src1") for i in range(20)]  # equal fingerprints
    docs += [(3000, None, None), (3001, "", "src1"), (None, docs[3][1], "src2"), docs[4], docs[4]]
    return docs, labels


def test_whole_chain(spark, tmp_path):
    docs, labels = made_up_corpus()
    tables = str(tmp_path)
    (spark.createDataFrame([(i, text, "en", source, len(text or ""), f"own {i}", i) for i, text, source in docs],
                           "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, score bigint")
     .write.parquet(f"{tables}/documents.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    held = spark.read.parquet(f"{tables}/documents.parquet")
    columns, counts = held.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        held = corpus_pipeline.stored(stage(spark, held, tables), "test")
        assert held.columns == columns, name
        assert held.where("not kept <=> concat('own ', coalesce(cast(doc_id as string), 'None'))").count() == 0, name
        counts.append({row.doc_id: row["count"] for row in held.groupBy("doc_id").count().collect()})
    judged, exact, near, mixed = counts
    clean = {i for i in range(900) if i % 5}
    assert len(clean & judged.keys()) > 0.98 * len(clean) and sum(i in judged for i in range(0, 900, 5)) < 10
    assert [i for i in exact if i == 1 or i is not None and 1000 <= i < 1050] == [1049] and exact[4] == 1
    assert sum(i == 2 or i is not None and 2000 <= i < 2020 for i in near) == 1
    assert len(clean & near.keys()) > 0.97 * len(clean)
    assert set(mixed) <= set(near)
    pieces = corpus_pipeline.pack_sequences(spark, held, tables)
    assert {row.doc_id: row.n for row in pieces.where("start = 0").groupBy("doc_id").agg(F.count("*").alias("n")).collect()} == mixed


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
