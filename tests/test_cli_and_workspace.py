from types import SimpleNamespace

import pytest

from parcelback import cli
from parcelback.session import with_defaults
from parcelback.sources import files
from parcelback.sources.workspace import materialize, scratch_tables, shared_folder


def test_cli_runs_job(spark, odd_dir, tmp_path):
    output_args = ["--output", f"{tmp_path}/out", "--result", f"{tmp_path}/rows"]
    cli.main(["sample_buyers", odd_dir, "--set", "fractions=[0.5]", *output_args])
    assert spark.read.parquet(f"{tmp_path}/rows").columns == [
        "buyer_id",
        "n_lines",
        "lines_in_50",
    ]
    assert (tmp_path / "out" / "sample_50" / "_SUCCESS").exists()


def test_defaults_respect_session_config_and_apply_until_last_context_exits(spark):
    defaults = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.openCostInBytes": "5",
    }
    with with_defaults(spark, defaults):
        with with_defaults(spark, defaults):
            pass
        assert [spark.conf.get(key) for key in defaults] == ["8", "5"]
    assert [spark.conf.get(key, None) for key in defaults] == ["8", None]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as store:
        (scratch_file,), (retained_file,) = (
            write(spark.range(1, numPartitions=1)).inputFiles()
            for write in (store, materialize)
        )
    assert files.exists(spark, retained_file) and not files.exists(spark, scratch_file)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
