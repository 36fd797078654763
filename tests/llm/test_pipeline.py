import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import listed, edge_case_rows
from tillhouse.llm import queries
from tillhouse.session import materialize


@pytest.fixture(scope="module")
def empty_corpus_dir(sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_its_target_document(spark, larger_dir):
    def read_table(name):
        return pq.read_table(f"{larger_dir}/{name}.parquet").to_pandas()

    quality_docs = (
        read_table("documents")
        .merge(read_table("labels"))
        .query("quality == 1 and n_chars > 3000")
    )
    first, second, third = (
        " ".join(text.split()[::-1]) for text in quality_docs.text.unique()[:3]
    )
    target_by_stage = {
        "quality_classifier": (103, third.replace(" ", "### ")),
        "exact_dedup": (104, first.replace(" ", "", 1)),
        "simhash_near_dedup": (105, second + " the"),
        "benchmark_decontamination": (
            106,
            f"{third} {read_table('benchmark').text[0]}",
        ),
    }
    rows = [(101, first), (102, second), *target_by_stage.values(), *edge_case_rows()]
    docs_df, expected_ids = corpora.make_df_with_conflicting_columns(spark, rows), set(
        range(101, 107)
    )
    for name, stage in corpus_pipeline.STAGES:
        schema, docs_df = docs_df.dtypes, materialize(stage(spark, docs_df, larger_dir))
        if name in target_by_stage:
            expected_ids.remove(target_by_stage[name][0])
            assert docs_df.dtypes == schema
        assert {doc_id for (doc_id,) in listed(docs_df, "doc_id")} & set(
            range(101, 107)
        ) == expected_ids
    assert {"sequence_id", "offset", "ids"} <= set(docs_df.columns)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.url_verdicts,
        queries.substring_dedup,
        queries.toxicity_scores,
        queries.benchmark_decontamination,
        queries.personal_data,
        queries.shard_assignment,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []
