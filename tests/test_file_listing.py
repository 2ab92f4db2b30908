"""Tests that files in large directories are listed and read on the executors."""

from pathlib import Path

from tests.support.tables import assert_rows_equal
from tests.support.work import recorded
from tripledger.plans import downloads
from tripledger.sources import files


def test_manifests_are_read_without_driver_side_listing(spark, awkward):
    with recorded(spark) as metrics:
        assert downloads.manifest_build(spark, awkward).collect()
    assert not list(metrics.nodes("Scan binaryFile"))


def test_list_visible_files_matches_spark_file_filtering(spark, output, monkeypatch):
    monkeypatch.setattr(files, "_CONTENT_BYTES_PER_BATCH", 8)
    visible_names = ["a", "b c/%20é.json", "d/e/f/g.gz", "_h=1/i", "j/k_l"]
    for name in [
        *visible_names,
        "empty",
        "_SUCCESS",
        "d/.draft",
        "_old/m",
        "n._COPYING_",
    ]:
        Path(output, name).parent.mkdir(parents=True, exist_ok=True)
        Path(output, name).write_text("" if name == "empty" else name)
    contents_df = files.with_contents(
        files.list_visible_files(spark, output, levels=2), output, "location"
    )
    expected = [(f"file:{output}/{name}", name, name) for name in visible_names]
    assert_rows_equal(
        contents_df.selectExpr("path", "location", "string(content)"), expected
    )
