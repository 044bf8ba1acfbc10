"""Test the main report job against manually computed totals for synthetic reviews."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from review_aspects import (
    FILM_ASPECTS,
    Aspect,
    Lexicon,
    Taxonomy,
    build_report,
    dictionary_paths,
    parse_reviews,
    read_dictionaries,
    read_reports,
    report_totals,
    run_report,
    with_aspect_ids,
    with_labels,
    with_leaf_scores,
    with_parent_scores,
)
from review_aspects.cli import main
from review_aspects.functions.constants import create_local_df
from tests.support import make_lines_df, collect_sorted_rows

LINES = [
    "30000000001,8,T16-2-11,男主角真帅真帅，情节跌宕起伏，悬念十足！",
    "2,10,T16-2-12,配乐让人感动,,",
    "3,7,T16-2-12,导演很搞笑，导演真搞笑",
    "3,7,T16-2-12,导演很搞笑，导演真搞笑",
    "4,4,T16-2-13,3d一般",
    "5,3,T16-2-13,结局太差，3D也差",
    "6,9,T16-2-14,导演好,配乐好",
    "7,8.5,T16-2-14,导演好",
]
TERMS = {
    "male_lead": ["男主角", "男主", "帅"],
    "development": ["跌宕起伏", "悬念"],
    "style": ["悬念"],
    "music": ["配乐", "配乐"],
    "director": ["导演"],
    "laughs": ["搞笑"],
    "tears": ["感动"],
    "ending": ["结局"],
    "picture": ["3D"],
}
TOTALS = {
    "high": {
        **{"theme": 1, "style": 1, "plot": 3, "development": 2, "tears": 1},
        **{"audiovisual": 2, "music": 2, "characters": 3, "male_lead": 3},
    },
    "middle": {"production": 2, "director": 2, "plot": 2, "laughs": 2},
    "low": {"plot": 1, "ending": 1, "audiovisual": 1, "picture": 1},
}


def format_section(header: str, separator: str, totals: dict[str, int]) -> list[str]:
    body = [
        f"{a.label}{separator}{totals.get(a.name, 0)}" for a in FILM_ASPECTS.aspects
    ]
    return [header, *body]


FILE_REPORT = [
    *format_section("high score movie", "    ", TOTALS["high"]),
    *format_section("middle score movie", "   ", TOTALS["middle"]),
    *format_section("-low score movie", "", TOTALS["low"]),
]


@pytest.fixture
def reviews(tmp_path) -> str:
    reviews_dir = tmp_path / "reviews"
    reviews_dir.mkdir()
    (reviews_dir / "monday.csv").write_bytes("\n".join(LINES[:3]).encode())
    (reviews_dir / "tuesday.csv").write_bytes("\r\n".join(LINES[3:]).encode())
    return str(reviews_dir)


@pytest.fixture
def dictionaries(tmp_path) -> str:
    for leaf in FILM_ASPECTS.leaves:
        path = tmp_path / "dictionaries" / dictionary_paths()[leaf.aspect_id]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\n".join(TERMS.get(leaf.name, [])).encode())
    return str(tmp_path / "dictionaries")


@pytest.fixture
def lexicon(spark, dictionaries) -> Lexicon:
    return Lexicon(read_dictionaries(spark, dictionaries, dictionary_paths()))


def collect_nonzero_totals(totals_df) -> dict[str, dict[str, int]]:
    rows = totals_df.collect()
    assert len(rows) == 72
    return {
        b: {r.aspect: r.mentions for r in rows if r.band == b and r.mentions}
        for b in TOTALS
    }


def collect_report_lines(report_df) -> list[str]:
    return [row.line for row in report_df.orderBy("line_no").collect()]


def read_report_files(report_dir: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in report_dir.glob("part-*")}


def test_totals_match_expected_counts(spark, lexicon):
    assert (
        collect_nonzero_totals(report_totals(make_lines_df(spark, LINES), lexicon))
        == TOTALS
    )


def test_duplicating_input_doubles_every_total(spark, lexicon):
    doubled = {
        band: {name: 2 * n for name, n in totals.items()}
        for band, totals in TOTALS.items()
    }
    assert (
        collect_nonzero_totals(report_totals(make_lines_df(spark, LINES * 2), lexicon))
        == doubled
    )


def test_empty_term_matches_every_review(spark):
    empty_term_lexicon = Lexicon(
        create_local_df(spark, [(22, "")], "aspect_id int, term string")
    )
    band_sizes = {"high": 2, "middle": 3, "low": 1}
    expected = {
        band: {"villain": size, "characters": size} for band, size in band_sizes.items()
    }
    assert (
        collect_nonzero_totals(
            report_totals(make_lines_df(spark, LINES), empty_term_lexicon)
        )
        == expected
    )


def test_per_review_scores_sum_to_totals(spark, lexicon):
    parsed_df = parse_reviews(make_lines_df(spark, LINES))
    scored_df = lexicon.with_scores(
        with_parent_scores(with_leaf_scores(parsed_df, lexicon), lexicon)
    )
    rows = scored_df.collect()
    assert len(rows) == 6
    for index, aspect in enumerate(FILM_ASPECTS.aspects):
        assert all(row[aspect.name] == row.scores[index] for row in rows)
        for band, totals in TOTALS.items():
            assert sum(r.scores[index] for r in rows if r.band == band) == totals.get(
                aspect.name, 0
            )


@pytest.mark.usefixtures("either_strategy")
def test_preserves_extra_input_columns(spark, lexicon):
    lines_df = make_lines_df(spark, LINES[:1]).selectExpr(
        "value", "1 fields", "2 scores", "3 `a.b`"
    )
    (row,) = with_parent_scores(parse_reviews(lines_df), lexicon).collect()
    assert (row.fields, row.scores, row["a.b"], row.characters) == (1, 2, 3, 3)


def test_each_run_appends_one_ordered_report_file(
    spark, reviews, dictionaries, tmp_path
):
    output_dir = tmp_path / "not" / "yet" / "there"
    run_report(spark, reviews, dictionaries, str(output_dir))
    first_run_files = read_report_files(output_dir)
    assert list(first_run_files.values()) == [
        "".join(f"{line}\n" for line in FILE_REPORT).encode()
    ]

    run_report(spark, reviews, dictionaries, str(output_dir), low_max=7, high_min=9)
    all_files = read_report_files(output_dir)
    assert len(set(all_files.values())) == 2
    assert first_run_files.items() <= all_files.items()
    reports_df = read_reports(spark, str(output_dir))
    assert (
        collect_report_lines(
            reports_df.filter(reports_df.report.isin(*first_run_files))
        )
        == FILE_REPORT
    )
    assert reports_df.count() == 150


def test_propagates_write_errors(spark, reviews, dictionaries, tmp_path):
    (tmp_path / "plain-file").write_text("")
    with pytest.raises(Py4JJavaError):
        run_report(
            spark, reviews, dictionaries, str(tmp_path / "plain-file" / "reports")
        )


def test_path_overrides_remap_dictionaries_to_other_aspects(
    spark, reviews, dictionaries
):
    paths = dictionary_paths()
    swapped_paths = {12: paths[13], 13: paths[12]}
    report_df = build_report(spark, reviews, dictionaries, path_overrides=swapped_paths)
    changed = [
        line
        for line, baseline in zip(collect_report_lines(report_df), FILE_REPORT)
        if line != baseline
    ]
    assert changed == ["笑点    1", "泪点    0", "笑点   0", "泪点   2"]


def test_cli_report_prints_console_layout(spark, reviews, dictionaries, capsys):
    main(["report", "--reviews", reviews, "--dictionaries", dictionaries])
    headers = {"high": "highScore", "middle": "middle Score", "low": "low Score"}
    expected = [
        line
        for band, header in headers.items()
        for line in format_section(
            f"{header} movies' focus: {'-' * 35}", "  :   ", TOTALS[band]
        )
    ]
    assert capsys.readouterr().out.splitlines() == expected


def test_cli_update_reads_each_file_once(spark, dictionaries, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for day, lines in enumerate([LINES[:3], LINES[3:]]):
        (landing_dir / f"{day}.csv").write_bytes("\n".join(lines).encode())
        path_args = ["--reviews", str(landing_dir), "--dictionaries", dictionaries]
        path_args += ["--state", f"{tmp_path}/state", "--output", f"{tmp_path}/{day}"]
        main(["update", *path_args])
    assert collect_report_lines(read_reports(spark, f"{tmp_path}/1")) == FILE_REPORT


def test_aspect_ids_and_labels_round_trip(spark):
    ids_df = create_local_df(
        spark, [(18,), (18,), (14,), (99,), (None,)], "aspect_id bigint"
    )
    labelled_df = with_labels(ids_df)
    assert collect_sorted_rows(labelled_df) == [
        (None, None, None, None, None),
        (14, "audiovisual", "视听", None, None),
        *[(18, "music", "音乐", 14, "视听")] * 2,
        (99, None, None, None, None),
    ]
    resolved_df = with_aspect_ids(labelled_df.select("label")).select("aspect_id")
    assert collect_sorted_rows(resolved_df) == [(None,), (None,), (14,), (18,), (18,)]


def test_rejects_invalid_taxonomies(spark):
    with pytest.raises(ValueError, match="unique"):
        Taxonomy([Aspect(1, "a", "甲"), Aspect(1, "b", "乙")])
    with pytest.raises(ValueError, match="at most"):
        Taxonomy(Aspect(aspect_id, "a", "甲") for aspect_id in range(1_001))
    duplicate_label_taxonomy = Taxonomy([Aspect(1, "a", "甲"), Aspect(2, "b", "甲")])
    with pytest.raises(ValueError, match="shared"):
        with_aspect_ids(
            create_local_df(spark, [], "label string"), duplicate_label_taxonomy
        )
