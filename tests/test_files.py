"""Text trees, gzip, person CSV files with bad rows, and delimited round trips.
The names and ages below are made up for the test."""

import gzip
import os

import pytest

from multiset import same_rows
from runnel.sources import files


def write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


@pytest.fixture
def tree(scratch):
    root = os.path.join(scratch, "logs")
    write(f"{root}/top.log", b"hello world\nfoo\r\n\n\tcaf\xc3\xa9 stra\xc3\x9fe\n")
    write(f"{root}/2024/03/n.log", b"nested one\n")
    os.makedirs(f"{root}/2024/04", exist_ok=True)
    with gzip.open(f"{root}/2024/04/z.log.gz", "wb") as f:
        f.write(b"gz one\ngz two\n")
    return root


def values(df):
    return [r.value for r in df.collect()]


def test_tree_top_level_and_gzip(spark, tree):
    everything = ["hello world", "foo\r", "", "\tcafé straße", "nested one", "gz one", "gz two"]
    assert sorted(values(files.read_lines(spark, tree))) == sorted(everything)
    assert sorted(values(files.read_lines(spark, tree, recursive=False))) == sorted(everything[:4])
    assert sorted(values(files.read_lines(spark, tree, file_glob="*.gz"))) == ["gz one", "gz two"]


def test_word_counts_written_as_lines_and_replaced(spark, tree, scratch):
    out = os.path.join(scratch, "counts")
    write(f"{out}/old.txt", b"STALE 1\n")
    files.write_word_counts(files.word_histogram(files.read_lines(spark, tree)), out)
    got = {r.word: r["count"] for r in files.read_word_counts(spark, out).collect()}
    assert got["GZ"] == 2 and got["STRASSE"] == 1 and got["CAF"] == 1 and "STALE" not in got


PEOPLE = (b'name,age\r\n"Holt, Ximena",59\r\nAna Brenn,43\r\n Padded ,7\r\nbad age, 42\r\n'
          b'blank,\r\nword,x\r\nonly-one\r\nthree,1,2\r\nneg,-4\r\n,5\r\nhuge,99999999999\r\n'
          b'"quote ""q""",30')


def test_people_csv_valid_rows_and_quarantine(spark, scratch):
    write(f"{scratch}/people/a/p1.csv", PEOPLE)
    write(f"{scratch}/people/p2.csv", b"name,age\nZed,1\n")
    q = os.path.join(scratch, "quarantine")
    got = files.read_people_csv(spark, f"{scratch}/people", quarantine_path=q).collect()
    assert same_rows(got, [("Holt, Ximena", 59), ("Ana Brenn", 43), (" Padded ", 7),
                           ("neg", -4), ("", 5), ('quote "q"', 30), ("Zed", 1)])
    assert sorted((r.line_no, r.line) for r in spark.read.parquet(q).collect()) == [
        (5, "bad age, 42"), (6, "blank,"), (7, "word,x"), (8, "only-one"), (9, "three,1,2"), (12, "huge,99999999999")]


def test_rejected_lines_have_their_numbers(spark, scratch):
    """Also in a file that several tasks read."""
    lines = ["name,age", "Ada,1", "", "Bo, 2", "open,\"3", "\"open,4", "", "one", "a,b,c", "Cy,5", "\"x, y\",z", "Ed,",
             "Fy,99999999999", "\"q\"\"\",6", "Gus,\"7\""] + ["Someone with a long name,8", "none"] * 40
    write(f"{scratch}/people/a/long.csv", "".join(f"{x}\r\n" for x in lines).encode())
    write(f"{scratch}/people/short.csv", b"name,age\n\nZed,1")
    write(f"{scratch}/people/empty.csv", b"")
    bad = {3: "fields", 4: "age", 5: "fields", 6: "fields", 7: "fields", 8: "fields", 9: "fields", 11: "age", 12: "age",
           13: "age", **{i: "fields" for i in range(17, 96, 2)}}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        lines_read = files.located_lines(spark, f"{scratch}/people")
        assert lines_read.select("file", "block").distinct().count() > 5
        got = [(os.path.basename(r.file), r.line_no, r.line, r.problem)
               for r in files.rejected_people(spark, f"{scratch}/people").collect()]
        loaded = [r.name for r in files.read_people_csv(spark, f"{scratch}/people").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(got) == sorted([("long.csv", i, lines[i - 1], p) for i, p in bad.items()] + [("short.csv", 2, "", "fields")])
    assert sorted(loaded) == sorted(["Ada", "Cy", 'q"', "Gus", "Zed"] + ["Someone with a long name"] * 40)


def test_pipe_round_trip_and_comma_read_fails(spark, scratch):
    people = spark.createDataFrame([("Holt, Ximena", 59), (" Padded ", 7), ("b", -1), ("a", 3)],
                                   files.PERSON_SCHEMA)
    out = os.path.join(scratch, "pipe")
    write(f"{out}/stale.csv", b"old|1\n")
    files.write_delimited(people, out, sep="|", sort_by=["name"])
    assert same_rows(files.read_delimited(spark, out, files.PERSON_SCHEMA).collect(),
                     people.collect())
    for part in os.listdir(out):
        if part.endswith(".csv"):
            names = [line.split("|")[0] for line in open(f"{out}/{part}").read().splitlines()]
            assert names == sorted(names)
    with pytest.raises(Exception):
        files.read_delimited(spark, out, files.PERSON_SCHEMA, sep=",").collect()
