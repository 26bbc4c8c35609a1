from quotelake.llm.__main__ import main
from tests.llm.support import documents
from tests.support import rows


def test_writes_query_result_to_new_directory(spark, tmp_path):
    documents([(1, "x" * 60), (2, "x" * 70)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["repeated_passages", str(tmp_path), str(tmp_path / "result")])
    assert rows(
        spark.read.parquet(str(tmp_path / "result")), "doc_id", "n_removed"
    ) == [(1, 0), (2, 70)]
