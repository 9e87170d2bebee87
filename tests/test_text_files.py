import gzip
from hashlib import md5

import pytest

from gaugeline.sources import text_files
from gaugeline.sources.file_ledger import claim_new_rows
from tests.support import assert_rows_equal, write_lines

HEADER_TO_COLUMN = {"Name": "name", "Size (m)": "size"}


@pytest.mark.usefixtures("tiny_splits")
def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = [f"line {i}" if i % 7 else "" for i in range(300)]
    write_lines(tmp_path / "b" / "second.txt", lines[:5])
    write_lines(tmp_path / "a" / "first.txt", lines)
    numbered_df = text_files.read_numbered_lines(spark, tmp_path)
    expected = [(1, line_no, line_no, text) for line_no, text in enumerate(lines, 1)]
    expected += [
        (2, line_no, 300 + line_no, text) for line_no, text in enumerate(lines[:5], 1)
    ]
    assert_rows_equal(
        numbered_df.select("file_id", "line_no", "row_id", "line_text"), expected
    )


def test_columns_are_mapped_by_header_per_file(spark, tmp_path):
    write_lines(
        tmp_path / "a b+é.csv", ["Name,Unused,Size (m)", '"x, ""y""",?, 1', "", "short"]
    )
    (tmp_path / "z.csv.gz").write_bytes(gzip.compress(b"Size (m),Name\r\n2,null\r\n"))
    df = text_files.read_csv_by_header(spark, tmp_path, HEADER_TO_COLUMN)
    assert_rows_equal(
        df.select("row_id", text_files.file_stem(), "name", "size"),
        [
            (2, "a b+é", 'x, "y"', " 1"),
            (3, "a b+é", "short", None),
            (5, "z", "null", "2"),
        ],
    )


def test_multi_line_option_allows_quoted_line_breaks(spark, tmp_path):
    path = write_lines(tmp_path / "a.csv", ["Name,Size (m)", '"two', 'lines",1'])
    df = text_files.read_csv_by_header(spark, path, HEADER_TO_COLUMN, multi_line=True)
    assert_rows_equal(df.select("name", "size"), [("two\nlines", "1")])


def test_missing_column_is_reported_in_error(spark, tmp_path):
    path = write_lines(tmp_path / "a.csv", ["Name,Size", "x,1"])
    with pytest.raises(ValueError, match=r'a\.csv lacks \["Size \(m\)"\]'):
        text_files.read_csv_by_header(spark, path, HEADER_TO_COLUMN)


def test_header_must_be_on_first_line(spark, tmp_path):
    path = write_lines(tmp_path / "a.csv", ["Name", "Name,Size (m)", "x,1"])
    with pytest.raises(ValueError, match=r'a\.csv lacks \["Size \(m\)"\]'):
        text_files.read_csv_by_header(spark, path, HEADER_TO_COLUMN)


def test_ledger_digest_is_md5_of_exact_hash_sums(spark):
    df = spark.range(500)
    hashes = df.selectExpr("xxhash64(1, id)", "xxhash64(2, id)").collect()
    hash_sums = " ".join(str(sum(column)) for column in zip(*hashes))
    assert_rows_equal(
        df.agg(text_files.aggregate_digest("id")),
        [(md5(hash_sums.encode()).hexdigest(),)],
    )


def test_reads_required_columns_from_wide_csv(spark, tmp_path):
    unused_columns = [f"c{i}" for i in range(198)]
    lines = [
        ",".join(["Size (m)", *unused_columns, "Name"]),
        ",".join(["1", *unused_columns, "x"]),
    ]
    df = text_files.read_csv_by_header(
        spark, write_lines(tmp_path / "a.csv", lines), HEADER_TO_COLUMN
    )
    assert_rows_equal(df.select("name", "size"), [("x", "1")])


def test_first_citation_line_is_header_only_if_it_contains_no_id(spark, tmp_path):
    write_lines(tmp_path / "a.csv", ["# comment", "1,2", "3,4"])
    write_lines(tmp_path / "b.csv", ["citing,cited", "5,6"])
    write_lines(tmp_path / "c.csv", ["x,7"])
    df = text_files.read_citation_files(spark, tmp_path).select("citing_id", "cited_id")
    assert_rows_equal(df, [(1, 2), (3, 4), (5, 6), (None, 7)])


@pytest.mark.parametrize("hidden", ["_north/1.csv", "north/_1.csv", "a/.b/c/1.csv.gz"])
def test_hidden_csv_file_is_reported_in_error(spark, tmp_path, hidden):
    for name in ("south/1.csv", "south/_SUCCESS"):
        write_lines(tmp_path / name, ["x"])
    assert text_files.read_lines(spark, tmp_path).count() == 1
    write_lines(tmp_path / hidden, ["x"])
    with pytest.raises(ValueError, match=f"would skip .*{hidden}"):
        text_files.read_lines(spark, tmp_path)


def test_file_is_treated_as_new_until_its_content_is_committed(spark, tmp_path):
    committed_batches = set()
    input_dir = f"{tmp_path}/in"

    def read_files(paths):
        lines_df = text_files.read_numbered_lines(spark, input_dir)
        return lines_df.filter(lines_df["file_path"].isin(paths))

    def claim_files(commit: bool = True) -> list[str]:
        batch = claim_new_rows(
            spark,
            input_dir,
            f"{tmp_path}/ledger",
            read_files,
            committed_batches.__contains__,
        )
        committed_batches.update([batch.name] if batch and commit else [])
        return (
            sorted(row.file_path.rpartition("/")[2] for row in batch.rows.collect())
            if batch
            else []
        )

    write_lines(tmp_path / "in" / "a.csv", ["x"])
    assert claim_files(commit=False) == ["a.csv"]
    write_lines(tmp_path / "in" / "b.csv", ["y"])
    assert claim_files() == ["a.csv", "b.csv"]
    write_lines(tmp_path / "in" / "a.csv", ["x"])
    write_lines(tmp_path / "in" / "copy.csv", ["y"])
    assert claim_files() == claim_files() == []
    write_lines(tmp_path / "in" / "a.csv", ["z"])
    assert claim_files() == ["a.csv"]
