"""End-to-end tests for the corpus pipeline, using a synthetic corpus with one test case per stage."""

import pytest

import corpus_pipeline
from tests.helpers import write_file
from tests.llm.corpus import edge_case_rows, prose

_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, size string",
    "labels": "doc_id bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
}
_CLEAN = range(100, 400)
_TOXIC = range(400, 440)
_COPY = 500
_LEAK = 501


def _write_inputs(input_dir, **rows_by_table):
    for name, schema in _SCHEMAS.items():
        write_file(input_dir / f"{name}.parquet", rows_by_table.get(name, []), schema)
    return str(input_dir)


@pytest.fixture
def folder(tmp_path):
    texts = {
        doc_id: prose(doc_id, 60 + doc_id % 40) for doc_id in (*_CLEAN, *_TOXIC, _LEAK)
    }
    texts |= {doc_id: f"Grumpf {texts[doc_id]} snarx grumpf" for doc_id in _TOXIC}
    texts |= {
        _COPY: texts[100].upper(),
        _LEAK: f"{texts[_LEAK]} {prose('question', 12)}",
    }
    docs = [
        (doc_id, text, "en", "abc"[doc_id % 3]) for doc_id, text in texts.items()
    ] + edge_case_rows()
    return _write_inputs(
        tmp_path,
        documents=[(*row, "mine") for row in docs],
        labels=[(doc_id, int(doc_id in _TOXIC)) for doc_id in range(100, 435)],
        benchmark=[(1, prose("question", 30))],
    )


def test_each_stage_applies_its_transform_and_preserves_other_data(
    spark, folder, tmp_path
):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage_inputs = []
    schema = docs.schema
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        stage_inputs.append(docs.toPandas())
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))

    ids = [set(df.doc_id.dropna()) for df in stage_inputs]
    assert [before - after for before, after in zip(ids, ids[1:4])] == [
        set(_TOXIC),
        {2, 3, _COPY},
        {_LEAK},
    ]
    assert stage_inputs[4].query("source == 'c'").doc_id.value_counts().max() > 1

    sharded = docs.toPandas()
    assert sorted(sharded.text.fillna("")) == sorted(stage_inputs[4].text.fillna(""))
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded.groupby("shard").slot
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    result = corpus_pipeline.run(spark, _write_inputs(tmp_path))
    assert result.collect() == [] and {"doc_id", "text", "shard", "slot"} < set(
        result.columns
    )
