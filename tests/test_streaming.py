"""Streaming jobs count every row exactly once, regardless of where they are interrupted."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from review_aspects import Lexicon, rejected_lines
from review_aspects.functions.constants import create_local_df
from review_aspects.plans import streams
from review_aspects.session import overridden
from review_aspects.sources.filesystem import FileSystem
from review_aspects.sources.tables import SCHEMAS, Tables
from review_aspects.streaming.feeds import stream_table
from review_aspects.streaming.monitors import ComplaintAlerts, DailyAspects, FilmBands
from review_aspects.streaming.review_logs import DistinctVersions, ScoredLines
from review_aspects.streaming.running_totals import (
    LexiconVersion,
    LexiconVersionTotals,
    RunningReport,
)
from tests.support import (
    assert_same_table,
    connect_duckdb,
    collect_sorted_rows,
    count_rows_on_disk,
)
from tests.warehouse import (
    make_edge_case_tables,
    july_timestamp,
    write_table,
    write_warehouse,
)


@pytest.mark.parametrize(
    ("job_type", "feed", "specification"),
    [
        (RunningReport, "review_lines", streams.STREAM_ASPECT_REPORT_SQL),
        (ScoredLines, "review_lines", streams.STREAM_SCORED_REVIEWS_SQL),
        (DailyAspects, "film_reviews", streams.STREAM_DAILY_ASPECTS_SQL),
        (DistinctVersions, "film_reviews", streams.STREAM_DISTINCT_REVIEWS_SQL),
        (FilmBands, "film_reviews", streams.STREAM_FILM_BANDS_SQL),
        (ComplaintAlerts, "film_reviews", streams.STREAM_COMPLAINT_ALERTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_recovers_from_failure_between_table_commit_and_checkpoint(
    spark, awkward, tmp_path, monkeypatch, job_type, feed, specification
):
    original_rename = FileSystem.rename

    def rename_then_fail(*args):
        original_rename(*args)
        raise OSError("stopped for the test")

    def run_batch(batch_index: int):
        batch_rows = make_edge_case_tables()[feed][batch_index::3]
        write_table(tmp_path / "feed" / f"{batch_index}.parquet", feed, batch_rows)
        job = job_type(spark, str(tmp_path / "job"), Tables(spark, awkward).lexicon)
        job.catch_up(stream_table(spark, str(tmp_path / "feed"), SCHEMAS[feed]))
        return job

    run_batch(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(FileSystem, "rename", rename_then_fail)
        run_batch(1)
    job = run_batch(2)

    expected = connect_duckdb(awkward).sql(specification).to_arrow_table()
    assert_same_table(job.result().toArrow(), expected)
    if job_type is ScoredLines:
        assert collect_sorted_rows(job.quarantine()) == collect_sorted_rows(
            rejected_lines(Tables(spark, awkward)[feed])
        )


def test_late_positive_reviews_retract_alert(spark, tmp_path):
    lexicon = Lexicon(
        create_local_df(spark, [(18, "配乐")], "aspect_id int, term string")
    )
    job = ComplaintAlerts(spark, str(tmp_path / "job"), lexicon)

    def ingest_and_get_alerts(
        batch_name: str, score: int, review_time, copies: int
    ) -> list[tuple]:
        rows = [(1, 7, None, score, review_time, "配乐", july_timestamp(60))] * copies
        write_table(tmp_path / "feed" / f"{batch_name}.parquet", "film_reviews", rows)
        job.catch_up(
            stream_table(spark, str(tmp_path / "feed"), SCHEMAS["film_reviews"])
        )
        return collect_sorted_rows(job.result())

    initial_alerts = ingest_and_get_alerts("complaints", 1, july_timestamp(2), copies=3)
    assert initial_alerts == [
        (7, july_timestamp(day).date(), 18, 3, 3) for day in range(-4, 3)
    ]
    assert ingest_and_get_alerts("praise", 9, july_timestamp(1), copies=13) == [
        (7, date(2016, 7, 2), 18, 3, 3)
    ]
    assert ingest_and_get_alerts("more praise", 9, july_timestamp(8), copies=13) == []


@pytest.mark.parametrize(
    ("job_type", "written"),
    [(ComplaintAlerts, {"days": 2, "alerts": 7}), (FilmBands, {"films": 1})],
    ids=["alerts", "bands"],
)
def test_late_review_does_not_rewrite_other_films(spark, tmp_path, job_type, written):
    lexicon = Lexicon(
        create_local_df(spark, [(18, "配乐")], "aspect_id int, term string")
    )
    job = job_type(spark, str(tmp_path / "job"), lexicon)

    def ingest_and_count_rows(batch_name: str, film_ids: list[int]) -> Counter:
        rows = [
            (1, film_id, None, 1, july_timestamp(2), "配乐", july_timestamp(60))
            for film_id in film_ids
        ]
        write_table(tmp_path / "feed" / f"{batch_name}.parquet", "film_reviews", rows)
        job.catch_up(
            stream_table(spark, str(tmp_path / "feed"), SCHEMAS["film_reviews"])
        )
        return Counter(
            {table: count_rows_on_disk(tmp_path / "job" / table) for table in written}
        )

    counts_before = ingest_and_count_rows("history", [*range(200)] * 3)
    other_film_rows = collect_sorted_rows(job.result().filter("film_id != 7"))
    assert ingest_and_count_rows("late", [7]) - counts_before == written
    assert collect_sorted_rows(job.result().filter("film_id != 7")) == other_film_rows


@pytest.mark.usefixtures("without_broadcast")
def test_stream_salts_terms_and_avoids_shuffle_on_empty_term(spark, awkward, tmp_path):
    write_table(
        tmp_path / "feed" / "all.parquet",
        "review_lines",
        make_edge_case_tables()["review_lines"],
    )
    job = RunningReport(spark, str(tmp_path / "job"), Tables(spark, awkward).lexicon)
    stream_df = stream_table(spark, str(tmp_path / "feed"), SCHEMAS["review_lines"])
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        query = job.start(stream_df, availableNow=True)
    query.awaitTermination()
    term_partitionings = re.findall(
        r"hashpartitioning\(_term[^)]*", query._jsq.explainInternal(False)
    )
    assert term_partitionings and all("_salt" in keys for keys in term_partitionings)
    expected = (
        connect_duckdb(awkward).sql(streams.STREAM_ASPECT_REPORT_SQL).to_arrow_table()
    )
    assert_same_table(job.result().toArrow(), expected)


def test_batch_can_span_lexicon_versions(spark, awkward, tmp_path):
    tables = Tables(spark, awkward)
    cutover_time = july_timestamp(1, hour=0)
    versions = [
        LexiconVersion("old", tables.lexicon),
        LexiconVersion("new", tables.next_lexicon, cutover_time),
    ]
    write_table(
        tmp_path / "feed" / "all.parquet",
        "film_reviews",
        make_edge_case_tables()["film_reviews"],
    )
    job = LexiconVersionTotals(spark, str(tmp_path / "job"), versions)
    query = job.start(
        stream_table(spark, str(tmp_path / "feed"), SCHEMAS["film_reviews"])
    )
    try:
        query.processAllAvailable()
        result_while_running = job.result().toArrow()
    finally:
        query.stop()
    expected = (
        connect_duckdb(awkward)
        .sql(streams.STREAM_DICTIONARY_SWITCH_SQL)
        .to_arrow_table()
    )
    assert_same_table(result_while_running, expected)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_dictionary_switch_fails_if_dictionary_is_missing(spark, tmp_path):
    tables = make_edge_case_tables()
    del tables["dictionary_files"][0]
    with pytest.raises(FileNotFoundError, match="音乐"):
        streams.stream_dictionary_switch(spark, write_warehouse(tmp_path, **tables))
