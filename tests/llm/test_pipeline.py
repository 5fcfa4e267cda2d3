"""End-to-end pipeline tests on a corpus with injected bad rows, and empty-input tests for every query."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from scorepath.llm import queries
from scorepath.plans.lineage import materialize
from tests.llm.corpus import (
    documents,
    encode_with_reference_tokenizer,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import LABELS_SCHEMA, insulting

CLEAN_ROWS = [
    (seed, prose(seed, lang=lang), lang)
    for seed, lang in enumerate(["aa", "bb", "cc"] * 60)
]
CLEAN_ROWS += [
    (200, prose(200, 30_000), "aa"),
    (201, prose(201), None),
    (None, prose(202), "aa"),
]
BAD_ROWS_BY_STAGE = {
    "toxicity": [(seed, insulting(seed), "aa") for seed in range(300, 360)],
    "language_id": [
        (400, None, "aa"),
        (401, "", None),
        (402, "12 34", "bb"),
        (403, "日本語のテキスト", None),
    ],
    "exact_dedup": [(500, prose(0).replace(" ", " \n"), "aa"), CLEAN_ROWS[1]],
    "simhash_near_dedup": [
        (600, prose(200, 30_001), "aa"),
        (601, prose(3).title(), "aa"),
    ],
}
QUERIES = [
    queries.document_languages,
    queries.document_pieces,
    queries.simhash_groups,
    queries.exact_duplicate_groups,
    queries.embedding_groups,
    queries.token_file_index,
    queries.balanced_shards,
    queries.packed_pieces,
    queries.toxicity_scores,
    queries.page_texts,
    corpus_pipeline.run,
]


def get_sorted_ids(rows) -> list[str]:
    return sorted(str(row[0]) for row in rows)


def test_each_stage_removes_only_its_own_bad_rows(spark, tmp_path):
    labels = [(row[0], 0) for row in CLEAN_ROWS[::2]] + [
        (row[0], 1) for row in BAD_ROWS_BY_STAGE["toxicity"][:40]
    ]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    bad_rows = dict(BAD_ROWS_BY_STAGE)
    df = input_df = with_conflicting_columns(
        documents(spark, sum(bad_rows.values(), CLEAN_ROWS))
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        df = materialize(stage(spark, df, str(tmp_path)))
        del bad_rows[name]
        assert df.dtypes == input_df.dtypes
        assert get_sorted_ids(df.select("doc_id").collect()) == get_sorted_ids(
            sum(bad_rows.values(), CLEAN_ROWS)
        ), name
    assert get_sorted_ids(
        pack_stage(spark, df, str(tmp_path)).filter("start = 0").collect()
    ) == get_sorted_ids(CLEAN_ROWS)


def test_cli_writes_every_token_to_a_sequence(spark, tmp_path, monkeypatch):
    rows = [*CLEAN_ROWS[:30], (200, prose(200, 5000), "aa")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline, "create_session", lambda name: spark)
    monkeypatch.setattr(
        "sys.argv",
        [
            "pipeline",
            str(tmp_path),
            f"{tmp_path}/out",
            "--index-dir",
            f"{tmp_path}/index",
        ],
    )
    corpus_pipeline.main()

    sequences = {
        row.sequence_id: row for row in spark.read.parquet(f"{tmp_path}/out").collect()
    }
    ids_by_doc = {doc_id: [] for doc_id, *_ in rows}
    for piece in spark.read.parquet(f"{tmp_path}/index").orderBy("start").collect():
        ids_by_doc[piece.doc_id] += sequences[piece.sequence_id].input_ids[
            piece.offset : piece.offset + piece.length
        ]
    expected = encode_with_reference_tokenizer(
        queries.WORD_VOCABULARY, [text for _, text, _ in rows], (queries.END_ID,)
    )
    assert list(ids_by_doc.values()) == expected
    assert sum(sum(row.loss_mask) for row in sequences.values()) == sum(
        map(len, expected)
    )
    for row in sequences.values():
        assert len(row.input_ids) == len(row.segment_ids) <= 4096
        assert row.loss_mask == [segment > 0 for segment in row.segment_ids]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(spark, small_data, tmp_path, query):
    for name in ("documents", "labels", "embeddings", "pages"):
        pq.write_table(
            pq.read_schema(f"{small_data}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []
