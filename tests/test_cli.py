import os

import pyarrow.parquet as pq
import pytest

from tests.support import (
    HOUR,
    START,
    create_df,
    collect_sorted_rows,
    write_input_tables,
)
from tickmart.cli import main
from tickmart.sources import landing


def tickmart(*args):
    main([str(arg) for arg in args])


def test_job_command_runs_job_by_name(spark, awkward_dir, tmp_path):
    tickmart("job", "top_movers", "--data", awkward_dir, "--output", tmp_path / "out")
    assert pq.read_table(tmp_path / "out").num_rows == 10
    with pytest.raises(SystemExit):
        tickmart("job", "no_such_job", "--data", awkward_dir)
    with pytest.raises(SystemExit, match="does not take --held-out-from"):
        tickmart(
            "job", "top_movers", "--data", awkward_dir, "--held-out-from", "2024-06-01"
        )


def test_load_command_is_idempotent(spark, tmp_path, capsys):
    staged_rows = [(1, "alpha", 2.0, START, START), (2, "beta", None, START, START)]
    data_dir = write_input_tables(tmp_path / "data", staged_prices=staged_rows)
    for inserted in (1, 0):
        tickmart("load", "--lake", tmp_path / "lake", "--data", data_dir)
        assert f"valid=1, rejected=1, inserted={inserted}" in capsys.readouterr().out


def test_raw_response_uses_file_mtime_as_landing_time(spark, at_scale, tmp_path):
    modified_at = START + HOUR
    landing_dir = tmp_path / "saved responses"
    bodies = {42: "{\n}", 43: ""}
    landing_dir.mkdir()
    for snapshot_id, body in bodies.items():
        (landing_dir / f"{snapshot_id}.json").write_text(body)
        os.utime(
            landing_dir / f"{snapshot_id}.json",
            (modified_at.timestamp(), modified_at.timestamp()),
        )
    assert collect_sorted_rows(landing.read_responses(spark, str(landing_dir))) == [
        (snapshot_id, body, None, None, modified_at.replace(tzinfo=None))
        for snapshot_id, body in bodies.items()
    ]
