"""End-to-end pipeline tests on a corpus with injected test cases. All PII is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyworks.llm.piece_model import read_piece_model
from tallyworks.llm.pieces import decode_ids
from tallyworks.llm.tables import DOCUMENT_COLUMNS, documents
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, generate_text
from tests.support import rows


def test_each_stage_processes_previous_stage_output(spark, table, small_dir, tmp_path):
    corpus_df = documents(spark, small_dir)
    english_text = (
        corpus_df.filter("lang = 'en' AND n_chars > 2000")
        .orderBy("doc_id")
        .first()
        .text
    )
    duplicate_text = " ".join(english_text.split()[::-1])
    pii_text = f"{' '.join(english_text.split()[::2])} write to pat@example.org {generate_text(0, 3)}"
    injected_df = table(
        [
            (8001, duplicate_text),
            (8002, duplicate_text),
            (8003, f"{duplicate_text} the end"),
            (8004, pii_text),
        ],
        DOCS_SCHEMA,
    )
    docs_df = corpus_df.unionByName(
        injected_df.union(table(EDGE_CASE_ROWS, DOCS_SCHEMA)), allowMissingColumns=True
    )

    colliding_columns = dict.fromkeys(
        ("score", "class_id", "spans", "topic", "sampled", "token_ids"), lit("x")
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df.withColumns(colliding_columns), small_dir).write.parquet(
            str(tmp_path / name)
        )
        stage_outputs[name] = docs_df = spark.read.parquet(str(tmp_path / name))
    *filtered_dfs, encoded_df = stage_outputs.values()
    assert all(tuple(df.columns) == DOCUMENT_COLUMNS for df in filtered_dfs)
    identified, deduplicated, redacted, mixed = (
        {row.doc_id: row for row in df.collect()} for df in filtered_dfs
    )

    assert (
        not {9001, 9002, 9003, 9004} & identified.keys()
        and identified[8001].lang == "en"
    )
    assert len(identified.keys() & range(200)) >= 198
    assert deduplicated.keys() & {8001, 8002, 8003, 8004} == {8001, 8004}
    assert (
        redacted.keys() == deduplicated.keys()
        and "write to [EMAIL]" in redacted[8004].text
    )
    assert all(row.n_chars == len(row.text) for row in redacted.values())
    assert mixed.items() < redacted.items() and 0.4 < len(mixed) / len(redacted) < 0.8
    decoded_df = decode_ids(encoded_df, read_piece_model())
    assert rows(decoded_df, "doc_id", "text") == rows(
        stage_outputs["mixing"], "doc_id", "text"
    )


def test_stages_do_not_truncate_long_texts(spark, table, small_dir):
    texts = [generate_text(seed, 60_000, vocabulary=500) for seed in range(6)]
    records = [
        (doc_id, text, "en", "books", len(text)) for doc_id, text in enumerate(texts)
    ]
    docs_df = table(records, documents(spark, small_dir).schema.toDDL())
    *filtered_dfs, encoded_df = (
        stage(spark, docs_df, small_dir) for _, stage in corpus_pipeline.STAGES
    )
    for df in filtered_dfs:
        assert set() < set(rows(df)) <= set(records)
    assert rows(encoded_df, "round_trip") == [(True,)] * len(texts)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    pq.write_table(
        pa.table({"doc_id": pa.array([], pa.int64())}), tmp_path / "documents.parquet"
    )
    encoded_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert "token_ids" in encoded_df.columns and encoded_df.isEmpty()
