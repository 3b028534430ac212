"""Tests that a distributed folder walk lists the same files as Spark's built-in file source."""

import pytest
from pyspark.errors import AnalysisException, PythonException

from carespark.sources import folders, globs, listing, storage
from tests.support import assert_rows, write_files, collect_rows


@pytest.fixture(scope="module")
def tree(tmp_path_factory):
    names = [
        "top.dcm",
        "a b/c%20@d,e.DCM",
        "a b/x:1_é.txt",
        "folder.dcm/inner.zip",
        "1/2/3/4/5/deep.dcm",
    ]
    names += [f"big/site/p{n}/{n}.dcm" for n in range(30)]
    hidden_names = [".hidden.dcm", "_staging/seen.dcm", "a b/.cache/seen.dcm"]
    folder = tmp_path_factory.mktemp("tree")
    (folder / "nothing here").mkdir()
    return write_files(
        folder, {name: name for name in names + hidden_names} | {"empty.dcm": b""}
    )


@pytest.mark.parametrize(
    ("pattern", "recurse", "count"),
    [
        ("*", True, 35),
        ("*", False, 1),
        ("*.dcm", True, 32),
        ("*.{zip,DCM}", True, 2),
        ("[^1]?.dcm", True, 10),
    ],
)
def test_walk_folder_matches_scan_folder(spark, tree, pattern, recurse, count):
    expected = collect_rows(
        listing.scan_folder(spark, tree, pattern, recurse).drop("content")
    )
    assert len(expected) == count
    assert_rows(listing.walk_folder(spark, tree, pattern, recurse), expected)


def test_multi_pass_walk_has_no_missing_or_duplicate_files(spark, tree):
    expected = collect_rows(listing.scan_folder(spark, tree).drop("content"))
    assert_rows(listing.walk_folder(spark, tree, folders_per_walk=2), expected)


@pytest.mark.parametrize(
    ("glob", "recurse", "count"),
    [
        ("*.dcm", True, 2),
        ("big/site/p1?/*.dcm", True, 10),
        ("b*/*/p[^12]", True, 8),
        ("{1/2/3,big/site/p{3,4}}/*", True, 3),
        ("{1/2/3,big/site/p{3,4}}/*", False, 2),
    ],
)
def test_glob_walk_matches_spark_without_calling_scan_folder(
    spark, tree, monkeypatch, glob, recurse, count
):
    expected = collect_rows(
        listing.scan_folder(spark, f"{tree}/{glob}", recurse=recurse).drop("content")
    )
    assert len(expected) == count
    monkeypatch.delattr(listing, "scan_folder")
    assert_rows(
        listing.walk_folder(
            spark, f"{tree}/{glob}", recurse=recurse, folders_per_walk=4
        ),
        expected,
    )


def test_glob_lists_only_folders_needed_to_expand_wildcards(tree, monkeypatch):
    listed_folders = []
    original_list_folder = storage.list_folder
    monkeypatch.setattr(
        storage,
        "list_folder",
        lambda folder, _: listed_folders.append(folder) or original_list_folder(folder),
    )
    base, glob_patterns = globs.split(f"{tree}/b*/site/p2?/2[05].dcm")
    matches = list(
        listing._walk(
            listing._FileFilter("*", True, False, False),
            99,
            base.rstrip("/"),
            glob_patterns,
        )
    )
    assert len(matches) == 2
    assert sorted(listed_folders) == [
        tree,
        f"{tree}/big/site",
        *[f"{tree}/big/site/p{n}" for n in range(20, 30)],
    ]


@pytest.mark.parametrize(
    ("location", "options", "names"),
    [
        (
            "",
            {"hidden": True, "pattern": "*e[nm]*"},
            [".hidden.dcm", "_staging/seen.dcm", "a b/.cache/seen.dcm"],
        ),
        ("", {"empty": True, "pattern": "*e[nm]*"}, ["empty.dcm"]),
        ("/_st*/*", {}, ["_staging/seen.dcm"]),
        ("/a*/x:*", {}, ["a b/x:1_é.txt"]),
    ],
)
def test_files_that_spark_skips_can_be_listed(spark, tree, location, options, names):
    listing_df = listing.walk_folder(spark, tree + location, **options)
    assert_rows(listing_df.select("path"), [(f"file:{tree}/{name}",) for name in names])


def test_existing_folder_name_is_literal_and_unmatched_glob_raises(spark, tmp_path):
    folder = write_files(tmp_path / "scans [2025]", {"a.json": "{}"})
    assert_rows(
        listing.read_text_files(spark, folder).select("path", "content"),
        [("a.json", "{}")],
    )
    with pytest.raises(FileNotFoundError):
        listing.walk_folder(spark, f"{tmp_path}/*/*.jsno")


def test_read_text_files_matches_with_and_without_walk(spark, tree):
    assert_rows(
        listing.read_text_files(spark, tree),
        collect_rows(listing.read_text_files(spark, tree, walk=False)),
    )


def test_walk_result_excludes_files_added_later(spark, tmp_path):
    listing_df = listing.walk_folder(spark, str(tmp_path))
    write_files(tmp_path, {"late.dcm": b"x"})
    assert listing_df.isEmpty()


def test_missing_folder_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        listing.walk_folder(spark, str(tmp_path / "missing"))


def test_folder_missing_on_executors_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "is_folder", lambda *_: True)
    with pytest.raises(PythonException, match="FileNotFoundError"):
        listing.walk_folder(spark, str(tmp_path / "not mounted"))
