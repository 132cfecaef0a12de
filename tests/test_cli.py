"""The command-line job: JSON records in, every output table out, reruns replace."""

from __future__ import annotations

import json

from graphloom.__main__ import main
from graphloom.plans.job import AUDIT_TABLES
from tests.test_graph_fixtures import BASE


def test_build_writes_every_output(spark, tmp_path, capsys):
    src = tmp_path / "bills.jsonl"
    src.write_text("\n".join(json.dumps(r) for r in BASE) + "\n", encoding="utf-8")
    out = tmp_path / "out"
    for _ in range(2):
        main(["build", "--input", str(src), "--output", str(out)])
    printed = capsys.readouterr().out
    assert '"edges"' in printed and '"keyNodeList"' in printed
    assert spark.read.parquet(str(out / "edges")).count() == 21
    assert spark.read.parquet(str(out / "vertices")).count() == 12
    for name in AUDIT_TABLES:
        assert (out / "logs" / name).is_dir()
    assert spark.read.text(str(out / "logs" / "keyNodeList")).count() == 14
