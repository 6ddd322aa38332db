"""Delivered CSV files with differently ordered and missing header columns (files built here)."""

from leadspark.config import FEATURES, LABEL, TEXT_COLUMNS
from leadspark.sources.delivered_csv import parse_files, read_history_csv, read_period_csv
from oracle import normalised, spark_rows


def write(folder, name, text):
    (folder / name).write_text(text)


def test_columns_match_by_header_name(spark, tmp_path):
    # Tiny delivered files with reordered and missing columns, made up for the test.
    write(tmp_path, "hist_a.csv", "x,y\n1,2\n3,4\n")
    write(tmp_path, "hist_b.csv", "y,x\n20,10\n")
    write(tmp_path, "hist_c.csv", "x\n100\n")
    rows = sorted((r.x, r.y, r.file_name) for r in read_history_csv(spark, str(tmp_path), ["x", "y"]).collect())
    assert rows == [("1", "2", "hist_a.csv"), ("10", "20", "hist_b.csv"), ("100", None, "hist_c.csv"), ("3", "4", "hist_a.csv")]


def test_period_files_match_exactly(spark, tmp_path):
    write(tmp_path, "p1_a.csv", "x\n1\n")
    write(tmp_path, "p10_a.csv", "x\n10\n")
    assert [r.x for r in read_period_csv(spark, str(tmp_path), "1", ["x"]).collect()] == ["1"]


def test_quotes_line_breaks_and_blank_lines(spark):
    # Made up for the test: a byte-order mark, CRLF, quoted commas, breaks and quotes, short and blank lines.
    text = '\ufeffb,"a",z\r\n"1,5",x,9\r\n\r\n,"say ""hi""\nthere"\r\n"", y ,'
    rows = parse_files(spark.createDataFrame([("f", text), ("empty", "")], "file_name string, content string"), ["a", "b", "c"])
    assert [tuple(r) for r in rows.collect()] == [("f", "x", "1,5", None), ("f", 'say "hi"\nthere', None, None), ("f", " y ", None, None)]


def test_stored_files_read_like_their_texts(spark, sf001, tmp_path):
    files = spark.read.parquet(f"{sf001}/delivered_csv.parquet").select("file_name", "content")
    for name, content in files.collect():
        (tmp_path / name).write_bytes(content.encode())
    columns = [*TEXT_COLUMNS, *FEATURES, LABEL]
    found = read_history_csv(spark, str(tmp_path))
    assert normalised(spark_rows(found)[1]) == normalised(spark_rows(parse_files(files, columns))[1])
    assert found.columns == ["file_name", *columns]
