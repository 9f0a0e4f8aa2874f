import json

import pytest

from tests.helpers import day, md5, rows_of, staff_spec, values_of
from vaultloom.cli import main

AUDIT_CONFIG = {
    "hdiff": {"name": "DIFF", "type": "STRING"},
    "ldts": {"name": "LOADED", "type": "TIMESTAMP"},
    "rsrc": {"name": "SOURCE", "type": "STRING"},
    "is_deleted": {"name": "GONE", "type": "INTEGER"},
    "job_instance": {"name": "JOB", "type": "STRING"},
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner for a resource directory with one input record and custom audit columns."""
    spec = staff_spec(
        file_archive_path="input/", search_expression="a.csv", skip_first_rows="0"
    )
    (tmp_path / "staff.json").write_text(json.dumps(spec))
    (tmp_path / "audit.json").write_text(json.dumps({"technical_fields": AUDIT_CONFIG}))
    (tmp_path / "input").mkdir()
    (tmp_path / "input/a.csv").write_text("person,firm,town,number\nAnn,Acme,Ulm,1\n")
    common_args = ["--resources", tmp_path.as_uri(), "--audit-config", "audit.json"]
    return lambda command, *extra_args, descriptor="staff.json": main(
        [command, descriptor, *common_args, *extra_args]
    )


def test_dry_run_prints_pending_rows(run, capsys):
    assert run("load", "--dry-run") == 0
    assert md5("Ann|Acme") in capsys.readouterr().out


def test_invalid_usage_logs_error_and_exits_nonzero(run, tmp_path, caplog):
    assert run("load", "--dry-run", descriptor="audit.json") == 1
    assert run("load", "--external") == 1
    assert run("clean", "--warehouse", str(tmp_path / "none"), "--prefix", "none_") == 1
    assert all(
        message in caplog.text
        for message in ("pipeline_name", "no destination", "no table")
    )
    with pytest.raises(SystemExit):
        run("compact")


def test_vault_load_and_maintenance_commands(spark, run, tmp_path, capsys):
    target_args = ["--warehouse", str(tmp_path / "vault"), "--prefix", "cli_"]
    assert run("load", *target_args, "--load-time", "2024-01-05", "--job-id", "7") == 0
    assert (
        run(
            "load",
            *target_args,
            "--load-time",
            "2024-01-05 12:00",
            "--job-id",
            "8",
            "--blind"
        )
        == 0
    )
    for command in ("compact", "runs", "clean", "check"):
        assert run(command, *target_args) == 0
    assert "homes" in capsys.readouterr().out
    assert run("purge", *target_args, "--satellite", "homes") == 0
    assert rows_of(spark.table("cli_staff.homes"), "town", "LOADED", "GONE", "JOB") == [
        ("Ulm", day(5), 0, "7")
    ]
    assert run("rollback", *target_args, "--job-id", "7") == 0
    assert values_of(spark.table("cli_staff.homes"), "town") == []
