"""Readers of raw files and the rating-line parser."""

from __future__ import annotations

import os
import tempfile

from tessera.sources import readers


def test_rating_lines_parse_or_go_to_quarantine(spark):
    # Made up for the test: valid lines and every kind of malformed one.
    lines = [
        "1::10::4::1700000000",
        " 2 :: 20 ::3:: 1700000001 ",
        "3::30::5::1700000002\r",
        "+4::40::-1::1700000003",
        "5::50::4.0::1700000004",
        "user6::60::3::1700000005",
        "7:70:3:1700000006",
        "8::80::3",
        "9::90::3::1::extra",
        "",
        "10::100::99999999999::1700000007",
        "1::10::4::1700000000",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "value STRING")
    ratings, quarantine = readers.parse_rating_lines(df)
    got = sorted(tuple(r) for r in ratings.collect())
    assert got == [
        (1, 10, 4, 1700000000), (1, 10, 4, 1700000000), (2, 20, 3, 1700000001),
        (3, 30, 5, 1700000002), (4, 40, -1, 1700000003),
    ]
    rejected = sorted(r.value for r in quarantine.collect())
    assert rejected == sorted(lines[4:11])
    assert ratings.count() + quarantine.count() == len(lines)


def test_vertex_names_with_quotes_and_spaces(spark):
    folder = tempfile.mkdtemp(prefix="names-")
    with open(os.path.join(folder, "names.txt"), "w") as handle:
        # Made up for the test: quoted names with spaces and an embedded quote.
        handle.write('1 "RED FOX"\n2 "SAY ""HI"""\n3 PLAIN\n')
    rows = sorted(tuple(r) for r in readers.read_vertex_names(spark, folder).collect())
    assert rows == [(1, "RED FOX"), (2, 'SAY "HI"'), (3, "PLAIN")]


def test_latin1_titles(spark):
    folder = tempfile.mkdtemp(prefix="titles-")
    with open(os.path.join(folder, "titles.dat"), "wb") as handle:
        # Made up for the test: a catalogue line in ISO-8859-1 with a quote.
        handle.write('42::Café "Le" (1990)::Drama\n'.encode("latin-1"))
    row = readers.read_item_titles(spark, folder).first()
    assert (row.item_id, row.title, row.genres) == (42, 'Café "Le" (1990)', "Drama")


def test_headed_csv_types_are_inferred(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "sales.csv"), "w") as handle:
        handle.write("sale_id,age,shops\n20000000001,1.5,3\n20000000002,,4\n")
    df = readers.read_csv_inferred(spark, folder)
    assert dict(df.dtypes) == {"sale_id": "bigint", "age": "double", "shops": "int"}
    assert sorted(tuple(r) for r in df.collect()) == [(20000000001, 1.5, 3), (20000000002, None, 4)]


def test_ratings_reader_with_fixed_types(spark):
    folder = tempfile.mkdtemp(prefix="ratings-")
    with open(os.path.join(folder, "ratings.dat"), "w") as handle:
        handle.write("7::42::4::1700000000\n8::43::5::1700000001\n")
    df = readers.read_ratings(spark, folder)
    assert [tuple(r) for r in df.orderBy("user_id").collect()] == [(7, 42, 4, 1700000000), (8, 43, 5, 1700000001)]


def test_rating_lines_table_splits_completely(spark, medium_dir):
    lines = readers.read_table(spark, medium_dir, "rating_lines").select("value")
    ratings, quarantine = readers.parse_rating_lines(lines)
    assert ratings.count() + quarantine.count() == lines.count()
    assert ratings.where("user_id IS NULL OR item_id IS NULL OR rating IS NULL OR rated_at IS NULL").count() == 0
    rejected = {r.value for r in quarantine.select("value").distinct().collect()}
    kept_text = {r.value for r in lines.join(quarantine, "value", "left_anti").select("value").distinct().collect()}
    assert not rejected & kept_text


def test_rejected_rating_lines_have_reasons(spark):
    # Made up for the test: one line per reason, plus a valid one.
    lines = ["  \t", "1::2::3", "1::2::x::4", "1::2::99999999999::4", "1::2::3::4"]
    df = spark.createDataFrame([(x,) for x in lines], "value STRING")
    got = {r.value: r.reason for r in readers.rating_line_faults(df).collect()}
    assert got == {
        "  \t": "blank", "1::2::3": "field_count", "1::2::x::4": "not_integer",
        "1::2::99999999999::4": "out_of_range",
    }


def test_rating_file_job_with_no_valid_lines(spark, tmp_path):
    from tessera.plans import ratings as rating_jobs

    folder = tmp_path / "tables"
    folder.mkdir()
    # Made up for the test: a rating-lines table where no line parses.
    spark.createDataFrame([("garbage",), ("",)], "value STRING").write.parquet(str(folder / "rating_lines.parquet"))
    assert rating_jobs.load_rating_files(spark, str(folder)).count() == 0


def test_adjacency_text_files_read_like_the_table(spark, small_dir, tmp_path):
    from tessera.operators import graph

    table = readers.read_table(spark, small_dir, "graph_lines").select("line")
    folder = str(tmp_path / "graph-text")
    table.write.text(folder)
    from_files = graph.vertex_degrees(graph.parse_adjacency(readers.read_lines(spark, folder, "line")))
    from_table = graph.vertex_degrees(graph.parse_adjacency(table))
    assert sorted(tuple(r) for r in from_files.collect()) == sorted(tuple(r) for r in from_table.collect())


def test_rating_files_are_read_once_into_known_folders(spark, tmp_path):
    from tessera.plans import ratings as rating_jobs

    spark.createDataFrame([("1::2::3::4",), ("1::2::x::4",), (None,)], "value STRING").write.parquet(str(tmp_path / "rating_lines.parquet"))
    output = str(tmp_path / "stored")
    assert [tuple(r) for r in rating_jobs.load_rating_files(spark, str(tmp_path), output).collect()] == [(1, 2, 3, 4)]
    rejected = spark.read.parquet(f"{output}/outcome=quarantine").select("line").collect()
    assert {r.line for r in rejected} == {"1::2::x::4", None}


def test_only_spaces_tabs_and_carriage_returns_are_trimmed(spark):
    # Made-up lines; a line feed inside a row is no white space of the format.
    lines = spark.createDataFrame([(" 1::2::3::4\r",), ("1::2::3::4\n",), ("1::\n2::3::4",)], "value string")
    good, bad = readers.parse_rating_lines(lines)
    assert good.count() == 1 and bad.count() == 2
