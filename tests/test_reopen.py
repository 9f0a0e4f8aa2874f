"""Test reopening a vault from a new process without a metastore. The input files are synthetic."""

import json
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

from tests.conftest import SHORT_LIVED_JVM_OPTIONS
from tests.helpers import FIRMS, PERSONS, RUN, STAFF, create_staff_df, values_of
from vaultloom import LoadOptions, Warehouse, get_session, load
from vaultloom.model import Kind
from vaultloom.plans.restart import load_increment, load_or_resume, find_unfinished_run
from vaultloom.plans.upkeep import deduplicate_tables
from vaultloom.streaming.runner import StreamConfig
from vaultloom.streaming.vault import start_vault_load

INCREMENTAL = STAFF.extracting(increment_field="number").only("firms")
INTERRUPTED = replace(STAFF.only("firms", "homes"), name="interrupted")
FIRST_ROW = ("Ann", "Acme", "Ulm", 1)


def ingest_person(warehouse: Warehouse, base_dir: Path, person: str) -> list[int]:
    """Append a person to the landing directory, run the stream, and return each micro-batch's input row count."""
    person_df = create_staff_df(warehouse.spark, (person, None, None, 1))
    person_df.write.parquet(str(base_dir / "landing"), mode="append")
    stream = warehouse.spark.readStream.schema(person_df.schema).parquet(
        str(base_dir / "landing")
    )
    query = start_vault_load(
        stream,
        warehouse,
        STAFF.only("persons"),
        StreamConfig(str(base_dir / "progress")),
        RUN,
    )
    query.awaitTermination()
    return [progress.numInputRows for progress in query.recentProgress]


def resume_loads(base_dir: Path) -> dict:
    spark_conf = {
        "spark.master": "local[2]",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.driver.extraJavaOptions": " ".join(SHORT_LIVED_JVM_OPTIONS),
    }
    warehouse = Warehouse(get_session(spark_conf), str(base_dir / "vault"))
    spark = warehouse.spark
    retired_paths = values_of(warehouse.retired_files(FIRMS.layout), "path")
    load(warehouse, STAFF.only("firms"), create_staff_df(spark, FIRST_ROW))
    load_increment(
        warehouse,
        INCREMENTAL,
        create_staff_df(spark, (None, "at the mark", None, 2), (None, "Bolt", None, 2)),
    )
    batch_sizes = ingest_person(warehouse, base_dir, "Bo")
    return {
        "retired": retired_paths,
        "open_job": find_unfinished_run(warehouse, INTERRUPTED).job_id,
        "batches": batch_sizes,
    }


def test_new_process_recovers_tables_high_water_mark_unfinished_run_and_checkpoint(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "vault"), "first_process_")
    load_increment(warehouse, INCREMENTAL, create_staff_df(spark, FIRST_ROW), RUN)
    superseded_paths = values_of(warehouse.scan(FIRMS.layout), "_metadata.file_path")
    deduplicate_tables(warehouse, [FIRMS])
    load_or_resume(
        warehouse,
        INTERRUPTED,
        create_staff_df(spark, FIRST_ROW),
        RUN,
        LoadOptions(stop_after=Kind.HUB),
    )
    ingest_person(warehouse, tmp_path, "Ann")

    command = [sys.executable, "-m", __name__, str(tmp_path)]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        stdout=subprocess.PIPE,
        check=True,
        timeout=300,
    )
    recovered_state = json.loads(result.stdout.splitlines()[-1])
    assert recovered_state == {
        "retired": superseded_paths,
        "open_job": RUN.job_id,
        "batches": [1],
    }
    assert values_of(warehouse.read(FIRMS.layout), "firm") == ["Acme", "Bolt"]
    assert values_of(warehouse.read(PERSONS.layout), "person") == ["Ann", "Bo"]


if __name__ == "__main__":
    print(json.dumps(resume_loads(Path(sys.argv[1]))))
