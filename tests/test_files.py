"""Test reading and writing review and dictionary files. The corrupt bytes are synthetic."""

import gzip

import pytest

from review_aspects import dictionary_paths, read_dictionaries, read_review_lines
from review_aspects.cli import main
from review_aspects.functions.constants import create_local_df
from review_aspects.plans.report import legacy_charset_report
from review_aspects.sources.dictionary_files import (
    CharsetError,
    parse_dictionary_entries,
    write_dictionary_files,
)
from review_aspects.sources.filesystem import FileSystem
from review_aspects.sources.review_files import write_review_lines
from tests.support import make_lines_df, collect_sorted_rows

DICTIONARIES = {
    "甲/lf.txt": ("a\n\n b \na\n", ["a", "", " b ", "a"]),
    "甲/crlf.txt": ('\ufeff"a,b"\r\nc\r\n', ['"a,b"', "c"]),
    "乙/cr.txt": ("a\r\rb", ["a", "", "b"]),
    "乙/lf.txt": ("a\u2028b\x85c\n\ufeffd", ["a\u2028b\x85c", "\ufeffd"]),
    "乙/empty.txt": ("", []),
    "乙/blank.txt": ("\n", [""]),
    "丙 100%/a+b {c}*#.txt": ("e", ["e"]),
}
PATHS = dict(enumerate(DICTIONARIES))


@pytest.fixture
def files(spark):
    rows = [(path, content) for path, (content, _) in DICTIONARIES.items()]
    return create_local_df(
        spark, [*rows, ("旧/甲/lf.txt", "ignored")], "path string, content string"
    )


@pytest.mark.parametrize("ascii_jvm", [False, True])
def test_dictionary_files_and_table_yield_same_entries(
    spark, files, tmp_path, monkeypatch, ascii_jvm
):
    if ascii_jvm:
        monkeypatch.setattr(FileSystem, "has_ascii_names_only", lambda _: True)
    expected = sorted(
        (leaf, term) for leaf in PATHS for term in DICTIONARIES[PATHS[leaf]][1]
    )
    write_dictionary_files(files, str(tmp_path))
    assert (
        collect_sorted_rows(read_dictionaries(spark, str(tmp_path), PATHS)) == expected
    )
    assert (
        collect_sorted_rows(read_dictionaries(spark, f"file://{tmp_path}/", PATHS))
        == expected
    )
    assert collect_sorted_rows(parse_dictionary_entries(files, PATHS)) == expected


@pytest.fixture(params=["spark", "local"])
def either_reader(request, monkeypatch) -> None:
    monkeypatch.setattr(
        FileSystem, "has_ascii_names_only", lambda _: request.param == "local"
    )


@pytest.mark.usefixtures("either_reader")
@pytest.mark.parametrize(
    ("encoding", "content"),
    [
        ("GBK", "配乐\r\n\n旋律"),
        ("GB18030", "\ufeff配乐\r\r旋律\r"),
        ("UTF8", "\ufeff配乐\n\n旋律\n"),
    ],
)
def test_reads_dictionaries_with_given_encoding(spark, tmp_path, encoding, content):
    (tmp_path / "music.txt").write_bytes(content.encode(encoding))
    (tmp_path / "empty.txt").touch()
    entries_df = read_dictionaries(
        spark, str(tmp_path), {1: "music.txt", 2: "empty.txt"}, encoding
    )
    assert collect_sorted_rows(entries_df) == [(1, ""), (1, "旋律"), (1, "配乐")]


@pytest.mark.usefixtures("either_reader")
@pytest.mark.parametrize(
    ("encoding", "content"),
    [
        ("utf-8", "配乐".encode("gbk")),
        ("gbk", "😂".encode("gb18030")),
        ("gb18030", b"a\n\x81"),
    ],
)
def test_encoding_mismatch_error_includes_file_name(spark, tmp_path, encoding, content):
    (tmp_path / "music.txt").write_bytes(content)
    (tmp_path / "plain.txt").write_bytes(b"bgm")
    with pytest.raises(CharsetError, match=f"{encoding}: [^,]*music.txt$"):
        read_dictionaries(
            spark, str(tmp_path), {1: "music.txt", 2: "plain.txt"}, encoding
        )


def test_report_matches_for_legacy_and_utf8_encodings(spark, awkward):
    legacy_rows = collect_sorted_rows(legacy_charset_report(spark, awkward))
    assert legacy_rows == collect_sorted_rows(
        legacy_charset_report(spark, awkward, "utf-8")
    )
    assert any(mentions for *_, mentions in legacy_rows)


def test_cli_accepts_encoding_option(spark, tmp_path, capsys):
    for leaf, path in dictionary_paths().items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes("配乐".encode("gbk") * (leaf == 18))
    (tmp_path / "feed.txt").write_text("1,9,t,配乐好\n", encoding="utf-8")
    command = [
        "report",
        "--reviews",
        f"{tmp_path}/feed.txt",
        "--dictionaries",
        str(tmp_path),
    ]
    main([*command, "--encoding", "gbk"])
    assert "音乐  :   1" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(command)
    assert "音乐.txt" in capsys.readouterr().err


def test_leaf_aspects_can_share_dictionary_file(spark, files, tmp_path):
    write_dictionary_files(files, str(tmp_path))
    paths_by_leaf = dict.fromkeys([1, 2], "乙/blank.txt")
    assert collect_sorted_rows(
        read_dictionaries(spark, str(tmp_path), paths_by_leaf)
    ) == [(1, ""), (2, "")]


def test_missing_dictionary_file_raises(spark, files, tmp_path):
    write_dictionary_files(files, str(tmp_path))
    paths_by_leaf = PATHS | {99: "甲/absent.txt"}
    with pytest.raises(FileNotFoundError, match="absent.txt"):
        read_dictionaries(spark, str(tmp_path), paths_by_leaf)
    with pytest.raises(FileNotFoundError, match="absent.txt"):
        parse_dictionary_entries(files, paths_by_leaf)


def test_hidden_dictionary_file_raises(spark, tmp_path):
    (tmp_path / "_draft.txt").write_text("a")
    with pytest.raises(ValueError, match="hidden"):
        read_dictionaries(spark, str(tmp_path), {1: "_draft.txt"})


def test_dictionary_writer_rejects_path_traversal(spark, tmp_path):
    traversal_df = create_local_df(
        spark, [("../outside.txt", "a")], "path string, content string"
    )
    with pytest.raises(ValueError, match="out of its folder"):
        write_dictionary_files(traversal_df, str(tmp_path / "inside"))


def test_review_lines_round_trip(spark, tmp_path):
    lines_df = make_lines_df(
        spark, ["", "", " a ", '"q",\\n', "a\u2028b\x0bc\x00", "😂" * 20_000]
    )
    write_review_lines(lines_df, str(tmp_path / "feed"))
    assert len(list((tmp_path / "feed").glob("part-*"))) > 1
    assert collect_sorted_rows(
        read_review_lines(spark, str(tmp_path / "feed"))
    ) == collect_sorted_rows(lines_df)


def test_reader_handles_bom_line_endings_gzip_and_invalid_bytes(spark, tmp_path):
    (tmp_path / "plain.csv").write_bytes(b"\xef\xbb\xbfa\r\nb\rc\xff\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"d"))
    lines_df = read_review_lines(spark, str(tmp_path))
    assert collect_sorted_rows(lines_df) == [("a",), ("b",), ("c\ufffd",), ("d",)]
