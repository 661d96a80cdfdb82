"""The command line writes a readable, sorted feature table."""

from __future__ import annotations

import glob
import json
import os

from vigil.__main__ import main
from vigil.session import fresh_path


def test_features_command(spark, data_root, capsys):
    out = fresh_path(spark, "cli-features")
    main(["features", "--data", os.path.join(data_root, "sf0.001"), "--out", out])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["rows"] > 0
    parts = sorted(glob.glob(os.path.join(out, "part-*.csv")))
    lines = [line for p in parts for line in open(p).read().splitlines()[1:]]
    assert len(lines) == report["rows"]
    keys = [tuple(int(x) for x in line.split(",")[:3]) for line in lines]
    assert keys == sorted(keys)


def test_stream_commands_resume(spark, data_root, capsys):
    from vigil.sources.tables import read_table

    root = fresh_path(spark, "cli-stream")
    source, table, ck = (os.path.join(root, p) for p in ("in", "table", "ck"))
    charts = read_table(spark, os.path.join(data_root, "sf0.001"), "chartevents")
    charts.where("stay_id % 2 = 0").coalesce(1).write.parquet(source)
    main(["stream-bins", "--source", source, "--table", table, "--checkpoint", ck])
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])["groups"]
    charts.where("stay_id % 2 = 1").coalesce(1).write.mode("append").parquet(source)
    main(["stream-bins", "--source", source, "--table", table, "--checkpoint", ck])
    second = json.loads(capsys.readouterr().out.strip().splitlines()[-1])["groups"]
    from vigil.streaming.signal_bins import hourly_partials, merge_partials

    expected = merge_partials(hourly_partials(charts, [220045, 220210, 220277, 220179, 220180, 220181])).count()
    assert 0 < first < second == expected

    procs = read_table(spark, os.path.join(data_root, "sf0.001"), "procedureevents")
    psource = os.path.join(root, "procs")
    procs.coalesce(1).write.parquet(psource)
    main(["stream-cases", "--source", psource, "--stays", os.path.join(data_root, "sf0.001"),
          "--table", os.path.join(root, "anchors"), "--checkpoint", os.path.join(root, "ck2")])
    anchors = json.loads(capsys.readouterr().out.strip().splitlines()[-1])["anchors"]
    from vigil.operators.cohort import case_cohort

    assert anchors == case_cohort(procs, read_table(spark, os.path.join(data_root, "sf0.001"), "icustays")).count()
