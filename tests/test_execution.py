"""Test the query plan and session properties that jobs rely on to scale."""

import re
from types import SimpleNamespace

import pytest

from review_aspects.cli import main
from review_aspects.operators.copies import merge_batch_duplicates
from review_aspects.plans.catalog import JOBS
from review_aspects.session import CHECKPOINT_DIR, new_work_folder, get_shared_folder
from tests.support import get_final_plan, collect_sorted_rows

SINGLE_PASS_JOBS = """
    aspect_report band_aspect_totals report_lines aspect_leaf_scores aspect_parent_scores
    band_threshold_sweep distinct_review_totals comma_tolerant_totals term_frequency_totals
    longest_match_totals folded_match_totals sampled_aspect_report band_aspect_rates
    aspect_band_association aspect_cooccurrence aspect_example_reviews aspect_sentiment
    approx_aspect_reach approx_length_quantiles term_usage band_top_terms
    redundant_terms lexicon_coverage lexicon_accuracy lexicon_change_impact film_band_report
    film_aspect_profile aspect_top_films film_aspect_scores genre_aspect_rates release_week_aspects
    monthly_aspect_trend film_aspect_spikes aspect_sentiment_with_negation term_precision
""".split()


@pytest.mark.parametrize("name", SINGLE_PASS_JOBS)
def test_job_matches_text_once_and_avoids_cartesian_joins(spark, awkward, name):
    plan = get_final_plan(JOBS[name](spark, awkward))
    assert plan.count("ArrowEvalPython") == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_report_reads_one_column_and_shuffles_only_counts(spark, awkward):
    plan = get_final_plan(JOBS["aspect_report"](spark, awkward))
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<value:string>"]
    assert sum("split(value" in line for line in plan.splitlines()) == 1
    first_stage = plan[plan.rindex("Exchange") :]
    assert first_stage.index("partial_count") < first_stage.index("ArrowEvalPython")


@pytest.mark.parametrize(
    "name", ["aspect_example_reviews", "aspect_top_films", "term_candidates"]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, awkward, name):
    assert re.search(
        "WindowGroupLimit.*Partial", get_final_plan(JOBS[name](spark, awkward))
    )


@pytest.mark.parametrize("name", ["daily_feed_quality", "distinct_review_totals"])
def test_duplicate_detection_excludes_text_from_shuffle_keys(spark, awkward, name):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)\)", get_final_plan(JOBS[name](spark, awkward))
    )
    assert shuffle_keys and not any(
        re.search(r"\b(value|comment)#", columns) for columns in shuffle_keys
    )


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda checkpoint_dir: setattr(
        context, "folder", checkpoint_dir
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_dirs_use_configured_checkpoint_dir():
    session = make_fake_cluster_session({CHECKPOINT_DIR: "hdfs:///shared/"})
    first_dir = new_work_folder(session, "job")
    second_dir = new_work_folder(session, "job")
    assert first_dir.startswith("hdfs:///shared/job-") and first_dir != second_dir
    assert session.sparkContext.folder == "hdfs:///shared/"


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_folder(make_fake_cluster_session({}))


def test_cli_lists_and_runs_jobs(spark, awkward, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    main(
        [
            "run",
            "aspect_report",
            "--data",
            awkward,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 24


def test_duplicates_are_merged_into_one_row_per_partition(spark):
    duplicates_df = spark.range(3_000, numPartitions=3).selectExpr(
        "id", "'好看' AS comment"
    )
    assert collect_sorted_rows(merge_batch_duplicates(duplicates_df, ["id"])) == [
        (n, "好看") for n in (0, 1_000, 2_000)
    ]
