"""The command line runs a job over a folder of tables and writes its result."""

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq


def test_job_command_writes_result(data_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/totals"
    done = subprocess.run(
        [sys.executable, "-m", "txnflow", "--master", "local[2]", "job", "volume_scorecard",
         "--tables", f"{data_dir}/sf0.001", "--out", out],
        capture_output=True, text=True, timeout=600,
        cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
    )
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(out)
    assert table.column_names == ["total_transactions", "total_volume"] and table.num_rows == 1
