"""Test stored table consistency under repeated, out-of-order and interrupted runs."""

from itertools import permutations
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from review_aspects import Arrivals, Lexicon, StoredTable
from review_aspects.cli import main
from review_aspects.functions.constants import create_local_df
from review_aspects.operators.incremental import (
    CurrentReviews,
    FilmTotals,
    make_additive_merge,
)
from review_aspects.plans.catalog import JOBS
from review_aspects.plans.deliveries import film_totals_merge, scored_reviews_upsert
from review_aspects.sources.filesystem import FileSystem
from review_aspects.sources.result_tables import replace_table
from tests.support import get_final_plan, collect_sorted_rows, count_rows_on_disk
from tests.warehouse import july_timestamp, write_warehouse

SUM_BY_KEY = make_additive_merge(["key"], ["n"])


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "table"), ["key"])


@pytest.fixture
def lexicon(spark) -> Lexicon:
    return Lexicon(
        create_local_df(spark, [(18, "配乐"), (20, "帅")], "aspect_id int, term string")
    )


def make_counts_df(spark, *rows):
    return create_local_df(spark, rows, "key int, n bigint")


def test_reading_missing_table_raises_unless_schema_is_given(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read("key int").columns == ["key"]


def test_merge_writes_only_affected_keys(spark, table, tmp_path):
    table.merge(make_counts_df(spark, (1, 1), (2, 1), (None, 1)), "monday", SUM_BY_KEY)
    snapshot_df = table.read()
    table.merge(
        make_counts_df(spark, (2, 5), (-3, 5), (None, 2)), "tuesday", SUM_BY_KEY
    )
    table.merge(make_counts_df(spark), "wednesday", SUM_BY_KEY)

    reader = StoredTable(spark, str(tmp_path / "table"))
    assert collect_sorted_rows(reader.read()) == [(None, 3), (-3, 5), (1, 1), (2, 6)]
    assert collect_sorted_rows(snapshot_df) == [(None, 1), (1, 1), (2, 1)]
    assert count_rows_on_disk(tmp_path) == 6


def test_incremental_load_writes_only_affected_rows(spark, lexicon, tmp_path):
    def make_batch_df(num_rows: int, day: int):
        return spark.range(num_rows).selectExpr(
            "id AS review_id",
            "id AS film_id",
            "9 AS score",
            "'配乐' AS comment",
            "'1,9,t,配乐' AS value",
            f"timestamp'2016-07-{day}' AS received_at",
        )

    current_reviews = CurrentReviews(spark, str(tmp_path / "current"), lexicon)
    totals = FilmTotals(spark, str(tmp_path / "totals"), lexicon)
    for job in (current_reviews, totals):
        job.load(make_batch_df(5_000, day=1), "history")
        job.load(make_batch_df(20, day=2), "update")
    assert (
        count_rows_on_disk(tmp_path / "current"),
        current_reviews.read().count(),
    ) == (5_020, 5_000)
    assert count_rows_on_disk(tmp_path / "totals") == 2 * 5_020
    assert collect_sorted_rows(totals.read().groupBy("mentions").count()) == [
        (1, 2 * 4_980),
        (2, 2 * 20),
    ]


def test_merge_rejects_mismatched_key_columns(spark, table, tmp_path):
    table.merge(make_counts_df(spark, (1, 1)), "monday", SUM_BY_KEY)
    with pytest.raises(ValueError, match="has the keys"):
        StoredTable(spark, str(tmp_path / "table"), ["n"]).merge(
            make_counts_df(spark), "tuesday", SUM_BY_KEY
        )


def test_merge_skips_duplicate_and_rejects_overlapping_arrival_ranges(spark, table):
    for arrivals in [
        ("feed", 1, 5, 9),
        ("feed", 1, 5, 9),
        ("feed", 6, 7, 1),
        ("other", 1, 5, 9),
    ]:
        table.merge(make_counts_df(spark, (1, 1)), Arrivals(*arrivals), SUM_BY_KEY)
    for arrivals in [("feed", 1, 5, 10), ("feed", 7, 9, 1)]:
        with pytest.raises(ValueError, match="overlaps"):
            table.merge(make_counts_df(spark, (1, 1)), Arrivals(*arrivals), SUM_BY_KEY)
    assert collect_sorted_rows(table.read()) == [(1, 3)]


@pytest.mark.parametrize(
    ("job", "rows"), [(film_totals_merge, 8), (scored_reviews_upsert, 4)]
)
def test_job_loads_new_rows_but_rejects_reload_with_different_cutoff(
    spark, tmp_path, job, rows
):
    def make_warehouse(name: str, *ids: int) -> str:
        timestamps = dict(
            zip(ids, [july_timestamp(-1), july_timestamp(1)], strict=True)
        )
        return write_warehouse(
            tmp_path / name,
            review_lines=[(key, ts, "1,9,t,配乐") for key, ts in timestamps.items()],
            film_reviews=[
                (key, key, key, 9, ts, "配乐", ts) for key, ts in timestamps.items()
            ],
            aspect_terms=[(18, "配乐")],
        )

    first_data_dir = make_warehouse("first", 1, 2)
    output_dir = str(tmp_path / "output")
    job(spark, first_data_dir, output_dir)
    assert job(spark, make_warehouse("second", 3, 4), output_dir).count() == rows
    assert (
        job(spark, f"file://{first_data_dir}/", output_dir)
        .filter("mentions = 1")
        .count()
        == rows
    )
    with pytest.raises(ValueError, match="overlaps"):
        job(spark, first_data_dir, output_dir, cutoff=july_timestamp(9))


@pytest.mark.parametrize("deliveries", [["a", "b", "a", "b"], [0, 1, 1, 0]])
def test_merge_and_append_are_idempotent(spark, table, tmp_path, deliveries):
    log_table = StoredTable(spark, str(tmp_path / "log"))
    for batch_id in deliveries:
        table.merge(make_counts_df(spark, (1, 1)), batch_id, SUM_BY_KEY)
        log_table.append(make_counts_df(spark, (1, 1)), batch_id)
    assert collect_sorted_rows(table.read()) == [(1, 2)]
    assert collect_sorted_rows(log_table.read()) == [(1, 1), (1, 1)]


def test_compaction_preserves_rows_and_committed_batch_ids(spark, tmp_path):
    log_table = StoredTable(spark, str(tmp_path / "log"))
    for batch_id in range(3):
        log_table.append(make_counts_df(spark, (batch_id, 1)), batch_id)
    log_table.compact()
    log_table.append(make_counts_df(spark, (2, 1)), 2)
    assert collect_sorted_rows(log_table.read()) == [(0, 1), (1, 1), (2, 1)]
    assert len(log_table.read().inputFiles()) == 1
    assert (log_table.superseded_folders(), count_rows_on_disk(tmp_path)) == ([], 3)


def test_compaction_lists_directories_from_earlier_runs_without_deleting_them(
    spark, table, tmp_path, capsys
):
    for batch_id in range(2):
        table.merge(make_counts_df(spark, (1, 1)), batch_id, SUM_BY_KEY)
    main(["compact", str(tmp_path / "table")])
    superseded_dirs = capsys.readouterr().out.split()
    assert len(superseded_dirs) == 2 and all(
        Path(path).exists() for path in superseded_dirs
    )
    assert collect_sorted_rows(table.read()) == [(1, 2)]
    assert "Exchange" not in get_final_plan(table.read())


def test_task_failure_leaves_table_unchanged(spark, table):
    table.replace(make_counts_df(spark, (1, 1)))
    failing_df = spark.range(4).selectExpr(
        "int(id) key", "if(id = 3, raise_error('lost'), id) n"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [(1, 1)]


def test_load_interrupted_before_commit_can_be_retried(
    spark, lexicon, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    lines_df = create_local_df(
        spark, [(None, "1,9,t,配乐")], "film_id bigint, value string"
    )
    totals = FilmTotals(spark, str(tmp_path / "totals"), lexicon)
    totals.load(lines_df, "monday")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FileSystem, "rename", raise_interrupt)
        totals.load(lines_df, "tuesday")
    assert collect_sorted_rows(totals.read()) == [
        (None, "high", 14, 1),
        (None, "high", 18, 1),
    ]

    totals.load(lines_df, "tuesday")
    assert collect_sorted_rows(totals.read()) == [
        (None, "high", 14, 2),
        (None, "high", 18, 2),
    ]


@pytest.mark.parametrize("order", list(permutations(range(2))))
def test_upsert_keeps_latest_version_regardless_of_batch_order(
    spark, lexicon, tmp_path, order
):
    batches = [
        [
            (1, 9, "帅", july_timestamp(1)),
            (2, 9, "帅", july_timestamp(1)),
            (3, 5, "b", july_timestamp(1)),
            (4, None, "帅", july_timestamp(1)),
        ],
        [
            (1, 2, "配乐帅", july_timestamp(2)),
            (2, 9, None, july_timestamp(2)),
            (3, 5, "a", july_timestamp(1)),
            (4, 0, "a", july_timestamp(1)),
        ],
    ]
    schema = "review_id bigint, score int, comment string, received_at timestamp"
    current_reviews = CurrentReviews(spark, str(tmp_path / "current"), lexicon)
    for index in order:
        current_reviews.load(
            create_local_df(spark, batches[index], schema), f"day {index}"
        )
    current_reviews.load(
        create_local_df(spark, batches[0], schema), "day 0 under another name"
    )
    assert collect_sorted_rows(current_reviews.read().drop("received_at")) == [
        (1, 2, "配乐帅", "low", 2),
        (3, 5, "b", "middle", 0),
        (4, 0, "a", "low", 0),
    ]


@pytest.mark.parametrize(
    "name", ["aspect_vector", "term_snippets", "review_rejects", "film_opinion_tags"]
)
def test_rerun_overwrites_output_as_plain_parquet(
    spark, awkward, no_reviews, tmp_path, name
):
    output_dir = str(tmp_path / "result")
    JOBS[name](spark, awkward, output_dir)
    rerun_rows = collect_sorted_rows(JOBS[name](spark, awkward, output_dir))
    assert (
        rerun_rows and collect_sorted_rows(spark.read.parquet(output_dir)) == rerun_rows
    )
    JOBS[name](spark, no_reviews, output_dir)
    assert spark.read.parquet(output_dir).count() == 0


def test_replace_table_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        replace_table(make_counts_df(spark, (1, 1)), str(tmp_path))
