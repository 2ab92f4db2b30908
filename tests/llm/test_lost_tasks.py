"""Tests that task failures and retries do not change results."""

from pyspark import TaskContext

from tests.llm.corpus import TextGenerator, create_documents_df
from tests.support.tables import assert_rows_equal
from tripledger.llm.sharding import shard_documents
from tripledger.llm.simhash import near_duplicates
from tripledger.llm.warc import read_archive, write_archive


def inject_task_failures(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits all rows."""

    def emit_then_fail_once(batches):
        for batch in batches:
            yield from (batch[i : i + 1] for i in range(len(batch)))
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("stopped by the test")

    return df.mapInArrow(emit_then_fail_once, df.schema)


def create_documents_with_duplicates(spark):
    generator = TextGenerator(1)
    return create_documents_df(spark, [generator.text() for _ in range(40)] * 2)


def test_task_retries_do_not_change_duplicate_groups_or_shards(spark):
    documents = create_documents_with_duplicates(spark)
    for operator in near_duplicates, shard_documents:
        assert_rows_equal(
            operator(inject_task_failures(documents)), operator(documents).collect()
        )


def test_archive_contains_each_page_exactly_once_after_task_retries(spark, output):
    pages = create_documents_with_duplicates(spark).selectExpr(
        "doc_id page_id", "source url", "text html"
    )
    write_archive(
        inject_task_failures(pages), output, dictionary_bytes=1_000, file_bytes=2_000
    )
    records = read_archive(spark, output).select("page_id", "refers_to")
    assert_rows_equal(records, [(n, n - 40 if n >= 40 else None) for n in range(80)])
