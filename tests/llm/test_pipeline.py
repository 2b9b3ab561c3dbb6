from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import replace_words, generate_text, with_conflicting_columns
from tests.llm.test_quality import (
    LABELS_SCHEMA,
    SITE_DOCS_SCHEMA,
    generate_synthetic_text,
)
from tests.support import make_arrow_table

QUESTION = generate_text("question", 30)


def write_tables(data_dir: Path, docs: list[tuple]) -> str:
    labels = [(n, int(n % 4 != 1), int(n % 4 == 2)) for n in range(120)]
    tables = {
        "documents": make_arrow_table(docs, SITE_DOCS_SCHEMA),
        "labels": make_arrow_table(labels, LABELS_SCHEMA),
        "benchmark": make_arrow_table([(1, QUESTION)], "item_id bigint, text string"),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    texts = {n: generate_synthetic_text(n, 100 + n) for n in range(160)}
    texts |= {200: None, 201: "", 202: texts[0], 203: replace_words(texts[40], [70])}
    texts |= {
        204: f"{generate_text(204, 200)} {QUESTION}.",
        208: generate_synthetic_text(208, 100_000),
    }
    rows = [(n, text, None if n % 5 else "hot", "en") for n, text in texts.items()]
    data_dir = write_tables(
        tmp_path, [*rows, rows[4], (None, generate_synthetic_text(212, 90), None, None)]
    )
    dropped_ids_by_stage = [
        {200, 201, *(n for n in range(160) if n % 4 in (1, 2))},
        {202},
        {203, None},
        {204},
    ]

    docs = with_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == input_docs.dtypes
        assert set(docs.collect()) == {
            row for row in input_docs.collect() if row.doc_id not in dropped_ids
        }
    _, pack = corpus_pipeline.STAGES[-1]
    first_chunks = pack(spark, docs, data_dir).filter("piece = 0").collect()
    assert sorted(row.doc_id for row in first_chunks) == sorted(
        set(texts).difference(*dropped_ids_by_stage)
    )


def test_empty_input_produces_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []


def test_end_to_end_on_sample_data(spark, data_root):
    chunks = corpus_pipeline.run(spark, str(data_root / "sf0.01")).drop("ids").collect()
    assert 600 < len({row.doc_id for row in chunks}) < 800
    assert (
        len({row.sequence_id for row in chunks})
        < 1.01 * sum(x.length for x in chunks) / 1024
    )
