import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("spark")


def run_stages(spark, docs, work_dir) -> dict[str, list[dict]]:
    results, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(work_dir)).write.parquet(str(work_dir / name))
        docs = spark.read.parquet(str(work_dir / name))
        results[name] = docs.toArrow().sort_by("doc_id").to_pylist()
    return results


def test_each_stage_handles_dirty_documents_and_preserves_clean_ones(spark, tmp_path):
    rng = random.Random(0)
    clean_records = [
        (n, prose(rng, 120, lang), lang, f"src{n % 20}")
        for n, lang in enumerate(["en", "de", "fr"] * 30)
    ]
    passage = clean_records[3][1][100:500]
    unique_text = prose(rng, 100)
    dirty_records = [
        (100, clean_records[0][1], "en", "src1"),
        (101, clean_records[1][1] + " und", None, None),
        (102, f"{unique_text}|{passage}|", None, None),
        (103, None, "en", "src1"),
        (104, "1234 5678", "en", "src1"),
        clean_records[2],
    ]
    results = run_stages(
        spark,
        with_conflicting_columns(
            documents(clean_records + dirty_records), "score", "epoch", "kept"
        ),
        tmp_path,
    )
    ids = {
        name: [row["doc_id"] for row in stage_rows]
        for name, stage_rows in results.items()
    }
    assert ids["language_id"] == sorted([*range(90), 2, 100, 101, 102])
    assert [row["lang"] for row in results["language_id"][-2:]] == ["de", "en"]
    assert ids["near_duplicates"] == [*range(90), 102]
    expected_texts = [*(record[1] for record in clean_records), f"{unique_text}||"]
    assert [(row["text"], row["n_chars"]) for row in results["repeated_passages"]] == [
        (t, len(t)) for t in expected_texts
    ]
    assert all(row in results["repeated_passages"] for row in results["source_mixing"])
    assert preserves_conflicting_columns(results["source_mixing"])
    assert ids["byte_bpe"] == ids["source_mixing"] != []
    assert all(
        row["decodes_to_text"] and row["n_tokens"] > 100 for row in results["byte_bpe"]
    )


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert not any(run_stages(spark, documents([]), tmp_path).values())


def test_pipeline_tokenizes_exported_documents_end_to_end(spark, export):
    tokenized = corpus_pipeline.run(spark, export)
    assert tokenized.selectExpr("every(decodes_to_text AND n_tokens > 0)").first()[0]
