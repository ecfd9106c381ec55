"""Comma-separated files of unknown columns, made up for the test."""

import csv

import pytest
from cellarlens.sources.delimited import read_delimited, read_records, with_found_types


def test_rows_do_not_depend_on_the_cuts(spark, tmp_path):
    """Line breaks, commas and quotes inside quotes give the same rows from one piece and from many."""
    rows = [[str(i), ["plain", "two\nlines", 'say ""hi""\n\n"', "a,b\r\nc", "\n" * 9, " padded "][i % 6] * (1 + i % 4), "é" * (i % 5)]
            for i in range(600)]
    path = tmp_path / "notes.csv"
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([["id", "note", "mark"], *rows])
    cuts = {"spark.sql.files.maxPartitionBytes": str(path.stat().st_size // 50), "spark.sql.files.openCostInBytes": "1"}
    found = []
    for settings in ({}, cuts):
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            pieces = spark.read.text(str(path)).rdd.getNumPartitions()
            found.append((pieces, sorted([[r.id, r.note, r.mark or ""] for r in read_delimited(spark, str(path)).collect()])))
        finally:
            for key in settings:
                spark.conf.unset(key)
    assert found[0][0] < 10 and found[1][0] >= 50
    assert found[0][1] == found[1][1] == sorted(rows)


def test_types_come_from_all_values(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "whole,big,number,flag,day,none,mixed,a.b,,Whole\n"
        "1,9223372036854775808,1.5,true,2026-01-01,NA,1,x,y,z\n"
        '-2,1,1e3,FALSE,2026-01-02,,true,"",NA,"3\n"\n'
        "+3,2,.5,NA,NA,NA,2,NA,y,4\n")
    typed = with_found_types(read_delimited(spark, str(tmp_path / "t.csv")))
    assert typed.dtypes == [("whole", "bigint"), ("big", "double"), ("number", "double"), ("flag", "boolean"), ("day", "string"),
                            ("none", "string"), ("mixed", "string"), ("a.b", "string"), ("column_9", "string"), ("Whole_2", "string")]
    assert sorted(r.whole for r in typed.collect()) == [-2, 1, 3]
    assert {r["Whole_2"] for r in typed.collect()} == {"z", "3\n", "4"}


def test_a_record_with_missing_fields_fails(spark, tmp_path):
    (tmp_path / "short.csv").write_text("a,b\n1,2\n3\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_delimited(spark, str(tmp_path / "short.csv")).collect()


def test_lines_are_not_moved_to_learn_where_records_start(spark, tmp_path):
    (tmp_path / "a.csv").write_text('x,y\n1,"a\nb"\n2,c\n')
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        records = read_records(spark, str(tmp_path / "a.csv"))
        assert "SortMergeJoin" not in records._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.record for r in records.collect()) == ['1,"a\nb"', "2,c", "x,y"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
