"""The command line runs a job and a preset."""

import json
import os

from compare import data_dir
from estateprep.__main__ import main


def test_job_and_prepare_commands(spark, scratch, capsys):
    folder = data_dir("sf0.001")
    assert main(["job", "store_zip_set", "--data", folder, "--out", f"{scratch}/zips"]) == 0
    assert spark.read.parquet(f"{scratch}/zips").count() > 0
    assert main(["prepare", "standard", "--data", folder, "--out", f"{scratch}/std"]) == 0
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["counts"]["train"] + report["counts"]["test"] > 0
    assert sorted(f for f in os.listdir(f"{scratch}/std") if not f.startswith(".")) == ["_SUCCESS", "split=test", "split=train"]
