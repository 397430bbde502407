import json

import pandas as pd
import pytest

from dunlin.cli import JOBS, main
from tests.support import assert_same_rows, run_sql_specification


def test_every_job_has_help(capsys):
    for args in [[], *([job] for job in JOBS)]:
        with pytest.raises(SystemExit) as exc_info:
            main([*args, "--help"])
        assert exc_info.value.code == 0
    assert "--patience" in capsys.readouterr().out


def test_report_is_written_under_job_name(spark, small_dir, tmp_path):
    assert main(["sms_delivery", "--input", small_dir, "--output", str(tmp_path)]) == 0
    assert_same_rows(
        pd.read_parquet(tmp_path / "sms_delivery"),
        run_sql_specification(small_dir, "sms_delivery"),
    )


def test_missing_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert (
        main(
            [
                "sms_delivery",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert (
        "holds no sms_receipts.parquet or sms_receipts.csv" in capsys.readouterr().err
    )
