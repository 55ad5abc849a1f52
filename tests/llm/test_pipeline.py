"""End-to-end tests of the five-stage pipeline on a synthetic corpus with one injected case per stage."""

import pytest

import corpus_pipeline
from foreloom.functions.frames import create_from_records
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, get_sorted_ids, generate_text

PASSAGE = generate_text(56, "passage")
QUESTION = generate_text(16, "question")
CLEAN_DOCS = [(100 + i, generate_text(60 + 5 * i, i)) for i in range(30)]
LOW_QUALITY_DOCS = [
    (200 + i, generate_text(80, -i).replace(" ", "### ")) for i in range(1, 12)
]
INJECTED_DOCS = [
    (300, CLEAN_DOCS[0][1]),
    (301, f"{CLEAN_DOCS[20][1]} A few words more."),
    (302, f"{generate_text(80, 'first')} {PASSAGE}"),
    (303, f"{PASSAGE} {generate_text(80, 'second')}"),
    (304, f"{generate_text(80, 'leak')} {QUESTION.upper()}"),
]


@pytest.fixture
def write_folder(spark, tmp_path):
    def write_inputs(rows: list) -> str:
        labels = [
            (doc_id, int(doc_id < 200))
            for doc_id, _ in CLEAN_DOCS[:20] + LOW_QUALITY_DOCS[:8]
        ]
        make_corpus(spark, rows).selectExpr(
            "*", "length(text) AS n_chars"
        ).write.parquet(f"{tmp_path}/documents.parquet")
        create_from_records(spark, labels, "doc_id long, quality int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        create_from_records(
            spark, [(1, QUESTION)], "item_id long, text string"
        ).write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_inputs


def test_each_stage_removes_only_its_injected_case(spark, write_folder):
    data_dir = write_folder(
        CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS + EDGE_CASE_ROWS
    )
    packed_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage_df.schema == spark.read.parquet(f"{data_dir}/documents.parquet").schema
        for stage_df in stage_dfs
    )

    retained_ids = [*dict(CLEAN_DOCS), 302, 303, 5, 5, 2**62, None]
    for stage_df, ids_dropped_downstream in zip(
        stage_dfs, ([5, 300, 301, 304], [304], [304], []), strict=True
    ):
        assert get_sorted_ids(stage_df.collect()) == sorted(
            retained_ids + ids_dropped_downstream, key=repr
        )
    docs_by_id = {
        row.doc_id: (row.text, row.n_chars) for row in stage_dfs[-1].collect()
    }
    assert all(
        docs_by_id[doc_id] == (text, len(text))
        for doc_id, text in [
            *CLEAN_DOCS,
            INJECTED_DOCS[2],
            (303, generate_text(80, "second")),
        ]
    )
    assert get_sorted_ids(packed_df.filter("piece = 0").collect()) == sorted(
        retained_ids, key=repr
    )


def test_empty_input_produces_no_sequences(spark, write_folder):
    assert corpus_pipeline.run(spark, write_folder([])).collect() == []
