"""End-to-end tests that run CLI commands sequentially in one workspace."""

import json

import pytest

from matinee.cli import main
from tests.support import write_landing_file


@pytest.fixture
def home(awkward, tmp_path):
    (tmp_path / "data").mkdir()
    for entity in ("movie", "user", "rating"):
        lines = (
            line for (line,) in awkward.rows(f"SELECT raw_line FROM {entity}_lines")
        )
        (tmp_path / "data" / f"{entity}s.dat").write_text(
            "\n".join(lines), encoding="utf-8"
        )
    return tmp_path


@pytest.mark.parametrize(
    "arguments",
    ["", "features", "features movie user", "features films", "train", "use recall"],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(["--home", "unused", *arguments.split()])
    assert exc_info.value.code == 2


def test_feature_job_fails_before_writing_if_output_exists(spark, home):
    main(["--home", str(home), "features", "user"], spark)
    with pytest.raises(FileExistsError):
        main(["--home", str(home), "features", "all"], spark)
    assert [folder.name for folder in (home / "features").iterdir()] == ["users"]


def test_pipeline_from_raw_files_to_served_recommendations(spark, home):
    def run_cli(arguments):
        main(["--home", str(home), *arguments.split()], spark)

    def read_output(path):
        return spark.read.parquet(str(home / path))

    run_cli("features all")
    run_cli("train rank")
    report = json.loads((home / "models/ranker/report.json").read_text())
    assert {"intercept", "age", "gender=M", "genre=Sci-Fi", "year", "tv3"} < set(
        report["weights"]
    )
    assert read_output("models/ranker/residuals").count() == report["examples"]
    exported = spark.read.text(str(home / "models/ranker/examples.libsvm"))
    assert exported.count() == report["examples"]
    run_cli(f"use rank --ratings {home}/ratings/train --output {home}/scored")
    assert read_output("scored").dropna(subset="rating").count() == report["examples"]

    run_cli("train recall")
    assert (
        json.loads((home / "models/factors/metrics.json").read_text())["test_rmse"] > 0
    )
    run_cli(f"use recall --output {home}/recalled")
    assert {
        count
        for _, count in read_output("recalled").groupBy("user_id").count().collect()
    } == {100}

    write_landing_file(
        home / "landing", 1_700_000_000, [(1010, 100, 4.0, 1_700_000_000)]
    )
    run_cli("refresh")
    run_cli("refresh")
    served = read_output("refresh/served").select("user_id", "list_rank").collect()
    assert sorted(served) == [(1010, rank) for rank in range(1, 11)]

    write_landing_file(home / "landing", 1_700_000_001, [(-5, 100, 4.0, 1_700_000_001)])
    run_cli(f"refresh --cold-start --everyone --ranker {home}/models/ranker")
    assert dict(read_output("refresh/served").groupBy("user_id").count().collect()) == {
        1010: 20,
        -5: 20,
    }
