"""The command-line runner."""

from __future__ import annotations

import pytest

from relayline.__main__ import main


def test_cli_writes_a_job_result(spark, sf01, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("cli") / "totals")
    main(["audit.total_run_counts", sf01, "--out", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf01}/run_counts.parquet").select("run_id").distinct().count()


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        main(["nothing.here", "/tmp"])
    with pytest.raises(SystemExit):
        main(["audit.no_such_job", "/tmp"])
