"""Read and write dictionary text files: one file per leaf aspect, one untrimmed term per line.

Each leaf maps to ``<parent label>/<label>.txt``, and other files are ignored. An empty file is an
empty dictionary. A missing file raises an error because its leaf would silently score zero. Files
can be read from a directory or from a table with ``path`` and ``content`` columns.
"""

import codecs
from collections.abc import Collection, Mapping
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    parse_url,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    try_validate_utf8,
    url_decode,
)

from review_aspects.functions.constants import typed_literal, create_local_df
from review_aspects.sources.filesystem import FileSystem, LocalFiles, escape_glob
from review_aspects.taxonomy import FILM_ASPECTS, Taxonomy

ENTRIES_SCHEMA = "aspect_id bigint, term string"
FILES_SCHEMA = "path string, content string"
UTF_8 = "utf-8"

_LEADING_BOM_PATTERN = r"\A\x{FEFF}"
_LINE_PATTERN = r"(?!\z)([^\r\n]*)(?:\r\n|\r|\n|\z)"


class CharsetError(ValueError):
    """Raised when dictionary files cannot be decoded with the specified encoding."""

    def __init__(self, paths: Collection[str], encoding: str):
        super().__init__(f"not valid {encoding}: {', '.join(sorted(paths))}")


def dictionary_paths(taxonomy: Taxonomy = FILM_ASPECTS) -> dict[int, str]:
    """Map each leaf ID to the relative path of its dictionary file."""
    paths = {}
    for leaf in taxonomy.leaves:
        if (parent_dir := taxonomy.parent_label(leaf)) is None:
            raise ValueError(
                f"leaf {leaf.name!r} has no folder, because its parent is unknown"
            )
        paths[leaf.aspect_id] = f"{parent_dir}/{leaf.label}.txt"
    return paths


def read_dictionaries(
    spark: SparkSession, base_dir: str, paths: Mapping[int, str], encoding: str = UTF_8
) -> DataFrame:
    """Read the files at ``paths`` under ``base_dir`` into one ``aspect_id, term`` row per line.

    ``encoding`` can be any encoding Python supports, such as GBK or GB18030. Invalid bytes raise
    ``CharsetError`` because the corrupted terms would silently fail to match.
    """
    if hidden_paths := [
        p for p in paths.values() if PurePosixPath(p).name.startswith(("_", "."))
    ]:
        raise ValueError(
            f"Spark would skip these dictionaries as hidden files: {hidden_paths}"
        )
    fs, encoding = _get_filesystem(spark, base_dir), codecs.lookup(encoding).name
    _require_files(
        paths, [path for path in paths.values() if fs.is_file(f"{base_dir}/{path}")]
    )
    if isinstance(fs, LocalFiles) or not paths:
        rows = [
            (p, _read_local_text(fs, f"{base_dir}/{p}", encoding))
            for p in sorted({*paths.values()})
        ]
        return _entries(create_local_df(spark, rows, FILES_SCHEMA), paths)

    input_paths = [escape_glob(f"{base_dir}/{path}") for path in set(paths.values())]
    absolute_paths = {
        leaf_id: fs.absolute(f"{base_dir}/{p}") for leaf_id, p in paths.items()
    }
    # Spark reports file paths as URIs. Escape "+" so url_decode does not turn it into a space.
    uri_path = parse_url("_metadata.file_path", lit("PATH"))
    path = url_decode(replace(uri_path, lit("+"), lit("%2B"))).alias("path")
    if encoding == UTF_8:
        lines = spark.read.text(input_paths).select(
            path, try_validate_utf8("value").alias("term")
        )
        _require_decoded(lines.filter("term IS NULL"), encoding)
        return lines.select(_explode_leaf_ids(col("path"), absolute_paths), "term")
    binary_df = (
        spark.read.format("binaryFile").load(input_paths).select(path, "content")
    )
    decoded_df = binary_df.withColumn("content", _try_decode(col("content"), encoding))
    _require_decoded(decoded_df.filter("content IS NULL"), encoding)
    return _entries(decoded_df, absolute_paths)


def parse_dictionary_entries(
    files_df: DataFrame, paths: Mapping[int, str]
) -> DataFrame:
    """Parse a DataFrame of dictionary files into the same rows as ``read_dictionaries``."""
    matched_df = files_df.filter(col("path").isin(list(paths.values())))
    _require_files(
        paths, [row.path for row in matched_df.select("path").distinct().collect()]
    )
    return _entries(matched_df, paths)


def write_dictionary_files(
    files_df: DataFrame, output_dir: str, encoding: str = UTF_8
) -> None:
    """Write each row's ``content`` verbatim to its ``path`` under ``output_dir``.

    Spark writers cannot set file names, so these few files are written from the driver one by one.
    """
    fs = _get_filesystem(files_df.sparkSession, output_dir)
    for path, content in files_df.select("path", "content").toLocalIterator():
        if ".." in PurePosixPath(path).parts:
            raise ValueError(f"dictionary path {path!r} leads out of its folder")
        fs.create_text(f"{output_dir}/{path}", content, encoding)


def _entries(files_df: DataFrame, paths: Mapping[int, str]) -> DataFrame:
    content = regexp_replace("content", _LEADING_BOM_PATTERN, "")
    lines = files_df.select(
        "path", explode(regexp_extract_all(content, lit(_LINE_PATTERN)))
    )
    return lines.select(_explode_leaf_ids(col("path"), paths), col("col").alias("term"))


def _read_local_text(fs: LocalFiles, path: str, encoding: str) -> str:
    try:
        return fs.read_text(path, encoding)
    except UnicodeDecodeError as error:
        raise CharsetError([path], encoding) from error


def _try_decode(content: Column, encoding: str) -> Column:
    """Decode a binary column, returning null for invalid input.

    Uses a UDF because Spark's built-in ``decode`` does not support Chinese encodings.
    """

    def decode_or_none(raw: bytes) -> str | None:
        try:
            return raw.decode(encoding)
        except UnicodeDecodeError:
            return None

    @arrow_udf("string")
    def decode_files(contents: pa.Array) -> pa.Array:
        return pa.array(map(decode_or_none, contents.to_pylist()), pa.string())

    return decode_files(content)


def _require_decoded(invalid_df: DataFrame, encoding: str) -> None:
    if invalid_paths := invalid_df.agg(collect_set("path")).first()[0]:
        raise CharsetError(invalid_paths, encoding)


def _get_filesystem(spark: SparkSession, path: str) -> FileSystem | LocalFiles:
    fs = FileSystem(spark, path)
    return LocalFiles(fs) if fs.has_ascii_names_only() else fs


def _require_files(paths: Mapping[int, str], existing_paths: Collection[str]) -> None:
    if missing := sorted(set(paths.values()) - set(existing_paths)):
        raise FileNotFoundError(f"missing dictionary files: {', '.join(missing)}")


def _explode_leaf_ids(path: Column, paths: Mapping[int, str]) -> Column:
    """Explode to one ``aspect_id`` row per leaf that uses the file at ``path``."""
    leaf_ids_by_path: dict[str, list[int]] = {}
    for leaf_id, leaf_path in paths.items():
        leaf_ids_by_path.setdefault(leaf_path, []).append(leaf_id)
    leaf_ids = typed_literal(leaf_ids_by_path, "map<string, array<bigint>>")[path]
    unknown_path_error = raise_error(
        concat(lit("no leaf uses the dictionary at "), path)
    )
    return explode(coalesce(leaf_ids, unknown_path_error)).alias("aspect_id")
