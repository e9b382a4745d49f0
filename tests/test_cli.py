import json
import os

import pytest

from encore.__main__ import main


def test_runner_writes_tables_and_refuses_existing_outputs(spark, small_dir, scratch, capsys):
    out = os.path.join(scratch, "rare")
    main(["filter_rare_tracks", "--data-dir", small_dir, "--out", out])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["output_rows"] == spark.read.parquet(out).count() <= report["listens_rows"]
    with pytest.raises(Exception):
        main(["filter_rare_tracks", "--data-dir", small_dir, "--out", out])
    split = os.path.join(scratch, "split")
    main(["split_listens_per_user", "--data-dir", small_dir, "--out", split])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["train_rows"] + report["validation_rows"] == spark.read.parquet(
        os.path.join(small_dir, "listens.parquet")).where("user_id IS NOT NULL").count()


def test_runner_writes_clean_table_and_quarantine(spark, small_dir, scratch, capsys):
    out = os.path.join(scratch, "cleaned")
    main(["clean_listens", "--data-dir", small_dir, "--out", out])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    counts = report["rows_per_outcome"]
    assert spark.read.parquet(os.path.join(out, "clean")).count() == counts["clean"]
    rejected = sum(v for k, v in counts.items() if k not in ("clean", "repeat"))
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == rejected
    assert sum(counts.values()) == report["listens_rows"]
