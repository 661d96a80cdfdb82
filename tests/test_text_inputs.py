"""The feature job reads headed delimited text as it reads Parquet."""

from __future__ import annotations

import glob
import os
import random

import pytest

from vigil.plans.compare import same_rows
from vigil.plans.feature_table import run_feature_job
from vigil.session import fresh_path
from vigil.sources.records import blocks_inside_quotes, file_lines
from vigil.sources.tables import read_table
from vigil.sources.text import read_delimited, write_delimited

TABLES = ["patients", "admissions", "icustays", "diagnoses_icd", "procedureevents", "chartevents", "d_items", "icd_crosswalk"]


@pytest.fixture(scope="module")
def text_copy(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    target = fresh_path(spark, "text-tables")
    for t in TABLES:
        write_delimited(read_table(spark, source, t), os.path.join(target, f"{t}.csv"))
    return source, target


def test_text_and_parquet_give_the_same_table(spark, text_copy):
    source, target = text_copy
    from_parquet = run_feature_job(spark, source).toPandas()
    from_text = run_feature_job(spark, target, fmt="csv").toPandas()
    assert len(from_text) > 0
    assert same_rows(from_text, from_parquet) is None


def test_malformed_timestamp_fails_the_job(spark, text_copy):
    _, target = text_copy
    broken = fresh_path(spark, "text-tables-broken")
    os.makedirs(broken)
    for t in TABLES:
        os.symlink(os.path.join(target, f"{t}.csv"), os.path.join(broken, f"{t}.csv"))
    # Replace the stays table with a copy whose first intime is made-up garbage.
    os.remove(os.path.join(broken, "icustays.csv"))
    os.makedirs(os.path.join(broken, "icustays.csv"))
    part = sorted(glob.glob(os.path.join(target, "icustays.csv", "part-*.csv")))[0]
    lines = open(part).read().splitlines()
    fields = lines[1].split(",")
    fields[5] = "2150-13-45 99:00:00"
    lines[1] = ",".join(fields)
    with open(os.path.join(broken, "icustays.csv", "part-00000.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        run_feature_job(spark, broken, fmt="csv").collect()


def test_columns_are_found_by_name(spark, tmp_path):
    path = str(tmp_path / "extract.csv")
    # Made-up rows: other column order, an unused column, a line break, quotes, and empty text.
    with open(path, "w") as fh:
        fh.write('note,extra,id\n"first line\nsecond, ""quoted"" ",x,1\n"",y,2\n,z,3\n')
    rows = read_delimited(spark, path, "id BIGINT, note STRING").collect()
    assert [tuple(r) for r in rows] == [(1, 'first line\nsecond, "quoted" '), (2, ""), (3, None)]
    with pytest.raises(ValueError, match="absent"):
        read_delimited(spark, path, "id BIGINT, absent STRING")
    assert read_delimited(spark, path, "id BIGINT, absent STRING", optional=True).columns == ["id"]


@pytest.fixture
def small_blocks(spark):
    names = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_large_file_is_read_by_many_tasks(spark, tmp_path, small_blocks, end):
    pick = random.Random(6)
    schema = "id BIGINT, note STRING, number DOUBLE"
    for k in range(3):
        # Made-up notes with line breaks, separators and quotes; one is longer than several blocks.
        with open(tmp_path / f"{k}.csv", "w", newline="") as file:
            file.write(f"note,id,extra,number{end}")
            for i in range(400):
                long = 5000 if i == 123 else pick.choice([0, 1, 5, 40])
                note = "".join(pick.choices(["a ", "b,", '""', end, "ü", "9\n"], k=long))
                note = pick.choice(["", " x ", f'"{note}"', f'"{note}"'])
                file.write(f'{note},{i},"z{end}",{i / 4}{end}' + end * (i % 50 == 7))
    rows = read_delimited(spark, str(tmp_path), schema)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    whole = read_delimited(spark, str(tmp_path), schema)
    assert sorted(map(repr, rows.collect())) == sorted(map(repr, whole.collect())) and rows.count() == 1200


def test_large_files_keep_the_checks(spark, tmp_path, small_blocks):
    body = "".join(f'{i},"two\nlines"\n' for i in range(500))
    (tmp_path / "good.csv").write_text("id,note\n" + body)
    lines = file_lines(spark, str(tmp_path / "good.csv"))
    assert lines.rdd.getNumPartitions() > 3 and blocks_inside_quotes(lines).count() > 0
    (tmp_path / "bad.csv").write_text("id,note\n" + body + "x1,late\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_delimited(spark, str(tmp_path / "bad.csv"), "id BIGINT, note STRING").collect()
    (tmp_path / "bad.csv").write_text("note,id\n" + body)
    with pytest.raises(ValueError, match="different headers"):
        read_delimited(spark, str(tmp_path), "id BIGINT, note STRING")
