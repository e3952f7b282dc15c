"""Tests for file, table and database I/O and for scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from matinee import schemas
from matinee.concurrency import run_concurrently
from matinee.sources import files, raw_files
from matinee.sources.database import JDBC_CONF_PREFIX, ServingDatabase
from matinee.sources.libsvm import read_libsvm, write_libsvm
from matinee.sources.scratch import materialize, new_scratch_path, scratch_scope
from matinee.sources.tables import append_table, create_small_dataframe, write_table
from tests.support import collect_sorted_rows


def make_unconfigured_spark_stub():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=sc, conf={})


def test_movie_lines_are_repaired_or_rejected(spark):
    # Synthetic test data; most lines are intentionally malformed.
    cases = {
        "1,Red Kite (1995),A|B": ("kept", 1, "Red Kite (1995)", "A|B"),
        "2,Harbour, The (1987),A,,": ("kept", 2, "Harbour  The (1987)", "A"),
        "id,title,genres": ("kept", 0, "title", "genres"),
        "4,A,B,C,D,E": ("too_many_fields", 4, "A B C D", "E"),
        "7,No Genre (2000),": ("too_few_fields", None, None, None),
        ",,,": ("too_few_fields", None, None, None),
        f"{2**63},A,B,C,D,E": ("id_overflow", None, None, None),
    }
    lines = create_small_dataframe(
        spark, [(line,) for line in cases], schemas.RAW_LINES
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(raw_files.parse_movie_lines(lines))
    } == cases
    lenient_df = raw_files.select_valid_movies(
        raw_files.parse_movie_lines(lines, max_fields=None)
    )
    assert (4, "A B C D", "E") in collect_sorted_rows(lenient_df)


def test_user_files_are_read_without_trimming_or_quoting(spark, tmp_path):
    # Synthetic test data; most lines are intentionally malformed.
    lines = [
        "1,F,30,4,01234",
        "",
        "  ",
        '2,"M, 5,x',
        ",,,",
        "3,M,1,2,z" + ",more" * 30_000,
    ]
    (tmp_path / "users.dat").write_text("\n".join(lines))
    assert collect_sorted_rows(
        raw_files.read_users(spark, str(tmp_path / "users.dat"))
    ) == [
        (None, None, None, None, None),
        (1, "F", 30, 4, "01234"),
        (2, '"M', None, None, None),
        (3, "M", 1, 2, "z"),
    ]


def test_rating_files_support_custom_separator(spark, tmp_path):
    (tmp_path / "ratings.dat").write_text(f"1::{2**40}::3.3::9\n")
    ratings = raw_files.read_ratings(spark, str(tmp_path / "ratings.dat"), "::")
    assert collect_sorted_rows(ratings) == [(1, 2**40, 3.3, 9)]


def test_only_empty_or_all_space_lines_are_skipped(spark, tmp_path):
    (tmp_path / "ratings.dat").write_text("\n  \n\t\n1,2\n")
    ratings = raw_files.read_ratings(spark, str(tmp_path / "ratings.dat"))
    assert collect_sorted_rows(ratings) == [
        (None, None, None, None),
        (1, 2, None, None),
    ]


def test_tables_allow_append_but_not_overwrite(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(1), path)
    append_table(spark.range(2), path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(5), path)
    assert collect_sorted_rows(spark.read.parquet(path)) == [(0,), (0,), (1,)]


def test_partition_folders_are_listed_in_numeric_order(spark, tmp_path):
    for name in ("n=10", "n=-1", "n=9", "_staging"):
        (tmp_path / name).mkdir()
    assert list(files.list_partition_folders(spark, str(tmp_path), "n")) == [-1, 9, 10]
    with pytest.raises(FileExistsError):
        files.publish_folder(spark, str(tmp_path / "_staging"), str(tmp_path / "n=9"))


def test_libsvm_omits_zeros_and_preserves_vector_size(spark, tmp_path):
    rows = [(0.1, [0.0, 0.0, 0.0]), (4.0, [25.0, 1 / 3, 0.0])]
    examples = create_small_dataframe(
        spark, rows, "label double, features array<double>"
    )
    write_libsvm(examples, f"{tmp_path}/out")
    text = "".join(part.read_text() for part in tmp_path.glob("out/part-*"))
    assert sorted(text.splitlines()) == ["0.1", f"4.0 1:25.0 2:{1 / 3}"]
    reloaded = read_libsvm(spark, f"{tmp_path}/out", 3).orderBy("label").collect()
    assert [(label, vector.toArray().tolist()) for label, vector in reloaded] == rows


def test_database_table_is_created_then_appended_to(spark):
    database = ServingDatabase.embedded(spark)
    rows = [
        (None, 1, 0.0),
        (-(2**63), 3, 0.1),
        (-1, 2, -1e300),
        (2**63 - 1, 2**63 - 1, 1 / 3),
    ]
    predictions = create_small_dataframe(
        spark, rows, "user_id bigint, movie_id bigint, prediction double"
    )
    database.append(predictions)
    database.append(predictions)
    assert collect_sorted_rows(database.read(spark)) == [
        row for row in rows for _ in range(2)
    ]


def test_database_uses_session_config_and_hides_credentials_in_repr():
    # The URL and credentials are dummy test values.
    settings = {
        "url": "jdbc:mysql://db.invalid/x",
        "connections": "3",
        "password": "not-a-secret",
    }
    conf = SimpleNamespace(
        getAll={JDBC_CONF_PREFIX + key: value for key, value in settings.items()}
    )
    database = ServingDatabase.from_settings(SimpleNamespace(conf=conf))
    assert (database.url, database.connections) == (settings["url"], 3)
    assert database.properties == {"password": "not-a-secret"}
    assert "not-a-secret" not in repr(database)


def test_cluster_does_not_fall_back_to_local_scratch_or_embedded_database():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_unconfigured_spark_stub(), "table")
    with pytest.raises(RuntimeError, match="url"):
        ServingDatabase.embedded(make_unconfigured_spark_stub())


def test_scratch_scope_cleans_up_only_its_own_paths(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3), "outer")
    with scratch_scope(spark):
        materialize(outer_df, "inner")
        assert list(checkpoint_dir.glob("matinee-inner-*"))
    assert not list(checkpoint_dir.glob("matinee-inner-*"))
    assert outer_df.count() == 3


def test_concurrent_steps_share_scratch_scope_and_propagate_errors(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch_scope(spark):
        with pytest.raises(ZeroDivisionError):
            run_concurrently(
                spark, lambda: 1 / 0, lambda: materialize(spark.range(3), "beside")
            )
        assert list(checkpoint_dir.glob("matinee-beside-*"))
    assert not list(checkpoint_dir.glob("matinee-beside-*"))
    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
